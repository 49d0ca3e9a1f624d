"""Streaming metrics that depend only on each ticker's most recent bars.

Bars can be corrected but are never deleted, so a bar that leaves the lookback window is never
needed again. State size therefore stays bounded however long the stream runs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lead, struct, when

from barmart.functions.windows import ticker_date_window
from barmart.operators.bars import (
    BAR_KEY,
    get_latest_versions,
    get_recent_bars,
    filter_valid_rows,
)
from barmart.operators.metrics import (
    METRIC_COLUMNS,
    SLOW_SMA_WINDOW,
    with_indicators,
    with_returns,
)
from barmart.operators.reports import rank_top_movers, filter_latest_day
from barmart.sources.table import Table
from barmart.sources.warehouse import Warehouse
from barmart.streaming.runner import StreamJob

_BAR_VERSION_COLUMNS = [*BAR_KEY, "close", "ingested_at"]


class CurrentMetrics(StreamJob):
    """Maintains each security's latest return, moving averages, volatility and relative strength."""

    name = "metrics"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.newest = self.table_by_ticker("newest_bars")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        _merge_latest_bars(self.newest, batch_df, SLOW_SMA_WINDOW, with_indicators)

    def result(self) -> DataFrame:
        return _read_current_metrics(self.newest).select(*METRIC_COLUMNS)


class MoversBoard(StreamJob):
    """Maintains the latest trading day's top movers, with sectors from the security master."""

    name = "movers"

    def __init__(self, warehouse: Warehouse, master: DataFrame, places: int = 20):
        super().__init__(warehouse)
        self.newest = self.table_by_ticker("newest_bars")
        self.board = self.table("board")
        self.master = master
        self.places = places

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        _merge_latest_bars(self.newest, batch_df, 2, with_returns)
        latest_returns = filter_latest_day(_read_current_metrics(self.newest))
        self.board.replace(rank_top_movers(latest_returns, self.master, self.places))

    def result(self) -> DataFrame:
        return self.board.read()


def _merge_latest_bars(
    table: Table,
    batch_df: DataFrame,
    lookback_days: int,
    metrics_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Store each ticker's most recent bars, with the `metrics_fn` output on the latest bar only."""

    def merge_bars(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        bars = get_recent_bars(
            get_latest_versions(
                existing_df.select(_BAR_VERSION_COLUMNS).union(incoming_df)
            ),
            lookback_days,
        )
        metrics_df = metrics_fn(bars)
        metrics_struct = struct(
            *(name for name in metrics_df.columns if name not in _BAR_VERSION_COLUMNS)
        )
        is_latest = lead("trade_date").over(ticker_date_window()).isNull()
        return metrics_df.select(
            *_BAR_VERSION_COLUMNS, when(is_latest, metrics_struct).alias("figures")
        )

    table.merge(filter_valid_rows(batch_df).select(_BAR_VERSION_COLUMNS), merge_bars)


def _read_current_metrics(table: Table) -> DataFrame:
    return (
        table.read()
        .filter("figures IS NOT NULL")
        .select(*_BAR_VERSION_COLUMNS, "figures.*")
    )
