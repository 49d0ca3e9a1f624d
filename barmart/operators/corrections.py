"""Apply late-arriving bars and corrections to stored bars and metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    isnull,
    lead,
    lit,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from barmart.functions.windows import (
    ticker_date_window,
    cumulative_window,
    ticker_window,
)
from barmart.operators.bars import BAR_KEY
from barmart.operators.metrics import METRIC_COLUMNS, SLOW_SMA_WINDOW, with_indicators
from barmart.operators.skew import broadcast_if_small

# Number of subsequent bars whose rolling windows include a changed close.
_LOOKBACK_ROWS = SLOW_SMA_WINDOW - 1

# Recent history starts _LOOKBACK_DAYS calendar days before the incoming bars, ignoring the
# _OUTLIER_FRACTION of tickers whose incoming bars start earliest.
_LOOKBACK_DAYS = 2 * _LOOKBACK_ROWS
_OUTLIER_FRACTION = 0.1


def split_batches(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per `ingested_at` value, oldest first."""
    timestamps_df = rows.select(unix_micros("ingested_at").alias("instant")).distinct()
    for (timestamp_us,) in timestamps_df.orderBy("instant").toLocalIterator():
        yield rows.filter(col("ingested_at") == timestamp_micros(lit(timestamp_us)))


def resolve_corrections(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming bars that are new or supersede a stored bar, with the upsert `outcome`.

    A bar that replaces a 'kept' bar is marked 'updated'; an 'inserted' bar stays 'inserted'.
    """
    version = struct("ingested_at", "close", "volume")
    existing_df = stored_df.select(*BAR_KEY, version.alias("old"), "outcome")
    outcome_expr = (
        "IF(outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome"
    )
    return (
        incoming_df.join(existing_df, BAR_KEY, "left")
        .filter(isnull("old") | (version > col("old")))
        .selectExpr(*incoming_df.columns, outcome_expr)
    )


def compute_metric_rows(bars: DataFrame) -> DataFrame:
    """Compute rows for a refreshable metrics table, keeping `ingested_at` to resolve corrections."""
    return with_indicators(bars).select(*METRIC_COLUMNS, "ingested_at")


def recompute_affected_metrics(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Recompute the metrics rows affected by the incoming bars.

    `reached` flags new or changed bars and any bar whose windows include one. The remaining rows
    only have a newer `ingested_at`. Indicators are recomputed from each ticker's first upserted
    bar, with just enough lookback to fill the longest window.
    """
    history_df = get_lookback_history(stored_df, incoming_df)
    first_upsert_date = F.min(when(col("altered"), col("trade_date"))).over(
        ticker_window()
    )
    last_dependent_date = lead("trade_date", _LOOKBACK_ROWS).over(ticker_date_window())
    is_needed = coalesce(last_dependent_date, first_upsert_date) >= first_upsert_date
    last_changed_bar = F.max(when(col("changed"), col("bar_no"))).over(
        cumulative_window(ticker_date_window())
    )
    return (
        with_indicators(
            _merge_bars(history_df, incoming_df)
            .withColumn("needed", is_needed)
            .filter("needed")
        )
        .withColumn(
            "reached",
            coalesce(col("bar_no") - last_changed_bar <= _LOOKBACK_ROWS, lit(False)),
        )
        .filter("reached OR altered")
        .select(*METRIC_COLUMNS, "ingested_at", "reached")
    )


def get_lookback_history(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return enough stored bars to fill the longest window for each incoming ticker.

    Recent history is enough for most tickers. Older bars are only shuffled for tickers with
    insufficient lookback, such as after a trading halt or a correction to an old bar.
    """
    first_dates_df = incoming_df.groupBy("ticker").agg(
        F.min("trade_date").alias("first_day")
    )
    start_percentile = percentile_approx(unix_date("first_day"), _OUTLIER_FRACTION)
    (start_day,) = first_dates_df.agg(zeroifnull(start_percentile)).first()
    is_recent = col("trade_date") >= date_from_unix_date(
        lit(start_day - _LOOKBACK_DAYS)
    )

    recent_df = stored_df.filter(is_recent).join(first_dates_df, "ticker")
    lookback_counts_df = (
        recent_df.filter("trade_date < first_day").groupBy("ticker").count()
    )
    short_lookback_df = first_dates_df.join(
        lookback_counts_df.filter(col("count") >= _LOOKBACK_ROWS), "ticker", "left_anti"
    )
    older_df = stored_df.filter(~is_recent).join(
        broadcast_if_small(short_lookback_df), "ticker", "left_semi"
    )
    return older_df.unionByName(recent_df.drop("first_day"))


def _merge_bars(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Keep each bar's latest version, flagged `altered` if new and `changed` if its close differs."""
    version = struct("ingested_at", "close")
    return (
        stored_df.withColumn("old", version)
        .unionByName(incoming_df, allowMissingColumns=True)
        .repartition("ticker")
        .groupBy(*BAR_KEY)
        .agg(F.max("old").alias("old"), F.max(version).alias("bar"))
        .selectExpr(
            *BAR_KEY,
            "bar.*",
            "bar IS DISTINCT FROM old AS altered",
            "bar.close IS DISTINCT FROM old.close AS changed",
        )
    )
