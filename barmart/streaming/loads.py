"""Streaming versions of the load and staging jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.operators.bars import (
    BAR_KEY,
    CLOSE_AND_VOLUME,
    get_latest_versions,
    filter_valid_rows,
)
from barmart.operators.loading import admitted_rows, compute_watermarks
from barmart.sources.table import month_partition
from barmart.sources.warehouse import Warehouse
from barmart.streaming.runner import StreamJob, is_batch_committed

_HIGH_WATERMARK_SCHEMA = (
    "ticker string, admitted_rows bigint, dropped_rows bigint, high_mark timestamp_ntz"
)


class HighWatermarkLoad(StreamJob):
    """Appends rows past their ticker's high watermark to the landing table and tracks row counts.

    Files must arrive in ingestion order, and rows with the same ingestion time must arrive together.
    """

    name = "load"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.marks = self.table("marks")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.marks, batch_id):
            return
        landing = self.warehouse.landing
        already_appended = is_batch_committed(landing, batch_id)
        if not already_appended and landing.version() != self._marked_version():
            self._take_marks_from_landing()
        watermarks = self.result()
        admitted_df = admitted_rows(batch_df, watermarks)

        # Commit the watermarks last so that a retried batch admits the same rows.
        if not already_appended:
            admitted_df = landing.append(admitted_df, batch_id=batch_id)
        # Count every row as dropped, then move admitted rows from that count to the admitted count.
        batch_stats = batch_df.selectExpr(
            "ticker", "0L AS admitted_rows", "1L AS dropped_rows", "date AS high_mark"
        ).union(admitted_df.selectExpr("ticker", "1L", "-1L", "NULL"))
        self.marks.replace(
            _accumulate_load_stats(batch_stats, watermarks),
            batch_id=batch_id,
            landing_version=self._marked_version() + 1,
        )

    def result(self) -> DataFrame:
        return self.marks.read_or_empty(_HIGH_WATERMARK_SCHEMA)

    def _marked_version(self) -> int:
        """Return the landing table version that the stored watermarks correspond to."""
        return self.marks.tag("landing_version") or 0

    def _take_marks_from_landing(self) -> None:
        """Recompute watermarks after another job changes the landing table, preserving row counts."""
        landing = self.warehouse.landing
        watermarks = compute_watermarks(landing.read()).selectExpr(
            "*", "0L admitted_rows", "0L dropped_rows"
        )
        row_counts = self.result().drop("high_mark")
        self.marks.replace(
            _accumulate_load_stats(watermarks, row_counts),
            landing_version=landing.version(),
        )


class LatestBars(StreamJob):
    """Maintains the latest valid version of every bar using an idempotent merge."""

    name = "bars"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.bars = self.table("latest", month_partition("trade_date"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.bars.merge(
            filter_valid_rows(batch_df).select(
                *BAR_KEY, *CLOSE_AND_VOLUME, "ingested_at"
            ),
            lambda existing_df, incoming_df: get_latest_versions(
                existing_df.unionByName(incoming_df), CLOSE_AND_VOLUME
            ),
        )

    def result(self) -> DataFrame:
        return self.bars.read()


def _accumulate_load_stats(
    new_stats: DataFrame, previous_stats: DataFrame
) -> DataFrame:
    combined_stats = new_stats.unionByName(previous_stats, allowMissingColumns=True)
    return combined_stats.groupBy("ticker").agg(
        F.sum("admitted_rows").alias("admitted_rows"),
        F.sum("dropped_rows").alias("dropped_rows"),
        F.max("high_mark").alias("high_mark"),
    )
