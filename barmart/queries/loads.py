"""Ingestion, incremental load and upsert queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, trunc

from barmart.functions.prices import is_valid_price
from barmart.operators.bars import filter_valid_rows
from barmart.operators.loading import find_skipped_rows
from barmart.operators.securities import build_dimension
from barmart.plans import intake, refresh, upserts
from barmart.queries.inputs import read_extract, read_landed, read_master
from barmart.sources.feed import compute_call_stats, parse_responses
from barmart.sources.inputs import input_path, read_input
from barmart.sources.schemas import LANDING
from barmart.sources.warehouse import Warehouse


def feed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bars from the live feed's JSON responses, quarantining invalid responses."""
    responses = read_input(spark, data_dir, "feed_responses")
    return intake.ingest_feed(Warehouse.temporary(spark), responses)


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed feed calls per ticker and whether the feed has since recovered."""
    return compute_call_stats(
        parse_responses(read_input(spark, data_dir, "feed_responses"))
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly rows that the high-watermark load appends to the landing table."""
    warehouse = Warehouse.temporary(spark)
    warehouse.landing.adopt(input_path(data_dir, "raw_prices"), LANDING)
    return refresh.load_incremental(
        warehouse, read_extract(spark, data_dir, "nightly_extracts")
    )


def skipped_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving bars and corrections that the nightly high-watermark load skips."""
    return find_skipped_rows(
        read_landed(spark, data_dir), read_input(spark, data_dir, "nightly_extracts")
    )


def corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the nightly batches, including late bars and corrections, and return all bars."""
    warehouse = Warehouse.temporary(spark)
    upserts.rebuild_bars(warehouse, read_landed(spark, data_dir))
    return upserts.upsert_bars(
        warehouse, read_extract(spark, data_dir, "nightly_extracts")
    )


def incremental_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the metric rows affected by the nightly batches."""
    warehouse = Warehouse.temporary(spark)
    upserts.rebuild_metrics(warehouse, read_landed(spark, data_dir))
    return upserts.refresh_metrics(
        warehouse, read_extract(spark, data_dir, "nightly_extracts")
    )


def security_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert nightly tickers and pending changes into the dimension, preserving surrogate keys."""
    warehouse = Warehouse.temporary(spark)
    master = read_master(spark, data_dir)
    warehouse.dimension.replace(
        build_dimension(filter_valid_rows(read_landed(spark, data_dir)), master)
    )
    batches = read_input(spark, data_dir, "nightly_extracts")
    changes = read_input(spark, data_dir, "security_changes")
    return upserts.update_dimension(warehouse, batches, master, changes)


def security_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each security's name and sector, with validity periods."""
    changes = read_input(spark, data_dir, "security_changes")
    master = read_master(spark, data_dir)
    return upserts.write_security_history(Warehouse.temporary(spark), master, changes)


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly landing table counts before and after compaction drops superseded rows."""
    landing_df = read_landed(spark, data_dir)
    landing_by_month = landing_df.groupBy(trunc("date", "month").alias("month_start"))
    compacted_by_month = intake.compact_landing(
        Warehouse.temporary(spark), landing_df
    ).groupBy("month_start")
    compacted_counts = compacted_by_month.agg(
        count("*").alias("rows_after"),
        count_if(~is_valid_price("close")).alias("invalid_kept"),
        count_distinct("ticker").alias("ticker_count"),
    )
    return landing_by_month.agg(count("*").alias("rows_before")).join(
        compacted_counts, "month_start"
    )
