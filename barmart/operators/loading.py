"""High-watermark filtering for incremental loads, and detection of the rows it skips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, unix_micros

from barmart.functions.prices import PRICE_COLUMNS, nan_to_null
from barmart.operators.bars import (
    BAR_KEY,
    get_latest_versions,
    filter_valid_rows,
    filter_to_date_range,
)
from barmart.operators.skew import HOT_KEY_THRESHOLD, route_by_key_size, salted_join
from barmart.operators.timeline import running_max
from barmart.sources.schemas import LANDING
from barmart.sources.scratch import materialize

# Sentinel ingestion timestamp that sorts the stored watermarks before every batch.
_MIN_TIMESTAMP_SQL = "timestamp_seconds(-1e11)"


def to_landing_schema(rows: DataFrame) -> DataFrame:
    """Select the landing table's columns in schema order and replace NaN prices with null."""
    return rows.select(LANDING.names).withColumns(
        {name: nan_to_null(name) for name in PRICE_COLUMNS}
    )


def compute_watermarks(landing_df: DataFrame) -> DataFrame:
    """Return the maximum stored `date` per raw ticker, including the time of day."""
    return landing_df.groupBy("ticker").agg(F.max("date").alias("high_mark"))


def with_admitted_flag(
    batches_df: DataFrame,
    watermarks_df: DataFrame,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add `admitted`: whether a row is dated after its ticker's watermark when its batch arrives.

    A batch is all rows with the same `ingested_at`. Its watermark is the maximum date across
    `watermarks_df` and all earlier batches, since a rejected row never exceeds the watermark. Any
    number of batches can therefore be evaluated in one pass, with the same result as loading them
    sequentially.
    """
    watermarks_df = watermarks_df.select("ticker", "high_mark")

    def with_watermark(rows: DataFrame) -> DataFrame:
        ingestion_window = Window.partitionBy("ticker").orderBy(
            unix_micros("ingested_at")
        )
        prior_max_date = F.max("date").over(
            ingestion_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        watermark = greatest(prior_max_date, "high_mark").alias("mark")
        return rows.join(watermarks_df, "ticker", "left").select(
            *rows.columns, watermark
        )

    def with_hot_key_watermark(rows: DataFrame) -> DataFrame:
        events_df = rows.selectExpr(
            "ticker", "ingested_at AS instant", "date AS value"
        ).union(watermarks_df.selectExpr("ticker", _MIN_TIMESTAMP_SQL, "high_mark"))
        batch_watermarks_df = running_max(events_df).selectExpr(
            "ticker", "instant AS ingested_at", "earlier AS mark"
        )
        return salted_join(
            rows,
            batch_watermarks_df,
            ["ingested_at", "ticker"],
            "left",
            hot_key_threshold,
        )

    return route_by_key_size(
        batches_df,
        ["ticker"],
        with_watermark,
        with_hot_key_watermark,
        hot_key_threshold,
    ).selectExpr(
        *batches_df.columns,
        "ticker IS NULL OR mark IS NULL OR (date > mark) IS TRUE AS admitted",
    )


def admitted_rows(batches_df: DataFrame, watermarks_df: DataFrame) -> DataFrame:
    """Return the rows that an incremental load appends, conformed to the landing schema."""
    return to_landing_schema(
        with_admitted_flag(batches_df, watermarks_df).filter("admitted")
    )


def find_skipped_rows(landing_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Find late-arriving bars and corrections that the watermark filter silently drops."""
    flagged_df = filter_valid_rows(
        materialize(with_admitted_flag(batches_df, compute_watermarks(landing_df)))
    )
    skipped_df = flagged_df.filter("NOT admitted").select(
        *BAR_KEY, "ingested_at", "close"
    )
    loaded_df = flagged_df.filter("admitted").drop("admitted")
    in_range_df = filter_valid_rows(filter_to_date_range(landing_df, skipped_df))
    stored_df = get_latest_versions(in_range_df.unionByName(loaded_df)).selectExpr(
        *BAR_KEY, "close AS stored_close", "ingested_at AS stored_at"
    )
    return (
        salted_join(skipped_df.distinct(), stored_df, BAR_KEY, "left")
        .filter(
            "stored_close IS NULL OR (stored_at < ingested_at AND stored_close <> close)"
        )
        .selectExpr(
            *skipped_df.columns,
            "stored_close",
            "IF(stored_close IS NULL, 'lost_bar', 'lost_correction') AS kind",
        )
    )
