"""Streaming monitors for the incoming feed: data quality, delivery gaps and price revisions."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    to_date,
    unix_micros,
    upper,
    when,
)

from barmart.functions.dates import time_slot, utc_date
from barmart.functions.prices import change
from barmart.functions.windows import preceding_window, ticker_window
from barmart.operators.bars import BAR_KEY, build_daily_bars, filter_valid_rows
from barmart.operators.skew import salted_join
from barmart.sources.scratch import materialize
from barmart.sources.table import Table, month_partition
from barmart.sources.warehouse import Warehouse
from barmart.streaming.runner import StreamJob, is_batch_committed


class QualityMonitor(StreamJob):
    """Counts missing or non-positive closes and late or duplicate bars per UTC ingestion date."""

    name = "quality"
    _SEEN_KEY = ["ingest_date", *BAR_KEY]
    _COUNTS = {
        "row_count": "count(*)",
        "null_closes": "count_if(close IS NULL OR isnan(close))",
        "nonpositive_closes": "count_if(close <= 0)",
        "late_rows": "count_if(trade_date < ingest_date)",
        "extra_versions": "count(*)",
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.seen = self.table("seen_bars", month_partition("ingest_date"))
        self.days = self.table("days")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.days, batch_id):
            return
        rows = batch_df.select(
            utc_date("ingested_at").alias("ingest_date"),
            upper("ticker").alias("ticker"),
            to_date("date").alias("trade_date"),
            "close",
        )
        count_exprs = [expr(sql).alias(name) for name, sql in self._COUNTS.items()]
        # Count every row as an extra version, then subtract one per bar not yet seen that day.
        adjustments = self._new_bars(rows, batch_id).selectExpr(
            "ingest_date", "-1 AS extra_versions"
        )
        batch_counts = rows.groupBy("ingest_date").agg(*count_exprs)
        self.days.merge(
            batch_counts.unionByName(adjustments, allowMissingColumns=True),
            self._add_up,
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self.days.read()

    def _new_bars(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the bar keys not seen in an earlier batch on the same ingestion date."""
        bar_keys = rows.select(self._SEEN_KEY).distinct()
        if self.seen.exists():
            date_filter = col("ingest_date") >= rows.agg(F.min("ingest_date")).scalar()
            seen_keys = self.seen.read_parts_of(rows).filter(
                date_filter & (col("batch_id") < batch_id)
            )
            bar_keys = bar_keys.join(seen_keys, self._SEEN_KEY, "left_anti")
        if is_batch_committed(self.seen, batch_id):
            return bar_keys
        return self.seen.append(
            bar_keys.withColumn("batch_id", lit(batch_id)), batch_id=batch_id
        )

    def _add_up(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(incoming_df, allowMissingColumns=True)
            .groupBy("ingest_date")
            .agg(*(F.sum(name).alias(name) for name in self._COUNTS))
            .withColumn("passed", expr("null_closes = 0 AND nonpositive_closes = 0"))
        )


class DeliverySessions(StreamJob):
    """Sessionizes each ticker's deliveries by inactivity gap. A late row can merge two sessions."""

    name = "sessions"

    def __init__(self, warehouse: Warehouse, max_gap_hours: int = 120):
        super().__init__(warehouse)
        self.sessions = self.table_by_ticker("spans")
        self.max_pause_seconds = max_gap_hours * 3_600

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.sessions, batch_id):
            return
        # Rows in a time bucket as wide as the maximum gap always share a session, so
        # pre-aggregating reduces each ticker to a few intervals per month before sorting.
        time_bucket = time_slot("ingested_at", self.max_pause_seconds).alias("slot")
        intervals = (
            filter_valid_rows(batch_df)
            .groupBy("ticker", time_bucket)
            .agg(
                F.min("ingested_at").alias("first_at"),
                F.max("ingested_at").alias("last_at"),
                count("*").alias("row_count"),
            )
            .drop("slot")
        )
        self.sessions.merge(intervals, self._joined, batch_id=batch_id)

    def result(self) -> DataFrame:
        sessions = self.sessions.read()
        max_ingested_at = sessions.agg(F.max("last_at")).scalar()
        return sessions.withColumn(
            "is_over", self._is_break(col("last_at"), max_ingested_at)
        )

    def _is_break(self, earlier: Column, later: Column) -> Column:
        return (
            unix_micros(later) - unix_micros(earlier)
            > self.max_pause_seconds * 1_000_000
        )

    def _joined(self, sessions: DataFrame, intervals: DataFrame) -> DataFrame:
        window_spec = ticker_window().orderBy("first_at")
        previous_max_end = F.max("last_at").over(preceding_window(window_spec))
        is_session_start = coalesce(
            self._is_break(previous_max_end, col("first_at")), lit(True)
        )
        return (
            sessions.unionByName(intervals)
            .withColumn("opened_at", when(is_session_start, col("first_at")))
            .withColumn("first_at", F.max("opened_at").over(window_spec))
            .groupBy("ticker", "first_at")
            .agg(
                F.max("last_at").alias("last_at"), F.sum("row_count").alias("row_count")
            )
        )


class RevisionAlerts(StreamJob):
    """Records one alert per close that revises a previously ingested bar by more than `threshold`."""

    name = "alerts"

    def __init__(
        self, warehouse: Warehouse, landing_df: DataFrame, threshold: float = 0.005
    ):
        super().__init__(warehouse)
        self.alerts = self.table("raised", month_partition("trade_date"))
        self.landed = landing_df
        self.threshold = threshold

    @cached_property
    def stored_bars(self) -> Table:
        """Baseline bars, built once and partitioned by month so a micro-batch scans only its months."""
        table = self.table("stored_bars", month_partition("trade_date"))
        table.replace(build_daily_bars(self.landed))
        return table

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_bars = filter_valid_rows(batch_df).selectExpr(
            *BAR_KEY, "close AS new_close", "ingested_at AS seen_at"
        )
        baseline_bars = self.stored_bars.read_parts_of(incoming_bars)
        batch_alerts = (
            salted_join(incoming_bars.distinct(), baseline_bars, BAR_KEY, "inner")
            .withColumn("revision", change("new_close", "close"))
            .filter(
                (col("ingested_at") < col("seen_at"))
                & (F.abs("revision") > self.threshold)
            )
            .withColumnsRenamed({"close": "stored_close", "seen_at": "first_seen_at"})
        )
        self.alerts.merge(
            materialize(self._first_sightings(batch_alerts)),
            lambda existing_df, incoming_df: self._first_sightings(
                existing_df.unionByName(incoming_df)
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    @staticmethod
    def _first_sightings(alerts: DataFrame) -> DataFrame:
        grouped_alerts = alerts.groupBy(
            *BAR_KEY, "new_close", "stored_close", "revision"
        )
        return grouped_alerts.agg(F.min("first_seen_at").alias("first_seen_at"))
