"""Data quality checks and audits for the landing table and the marts built from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, trunc

from barmart.operators import audits, quality
from barmart.operators.bars import (
    CLOSE_AND_VOLUME,
    CLOSE_ONLY,
    get_priced_tickers,
    stage_bars,
    filter_valid_rows,
)
from barmart.operators.coverage import find_calendar_gaps
from barmart.operators.metrics import with_returns
from barmart.operators.repair import repair_bars
from barmart.operators.replay import replay_gate
from barmart.operators.requests import get_closes_as_of_request
from barmart.operators.securities import find_coverage_gaps
from barmart.plans.intake import validate_rows
from barmart.queries.inputs import read_bars, read_landed, read_master
from barmart.sources.inputs import read_input
from barmart.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violation counts for the five checks on marts derived from the landing table."""
    landing_df = read_landed(spark, data_dir)
    return quality.check_marts(
        with_returns(stage_bars(landing_df, CLOSE_ONLY)), get_priced_tickers(landing_df)
    )


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers and dates that fail the quality gate so they can be repaired."""
    return quality.find_violations(
        with_returns(stage_bars(read_landed(spark, data_dir), CLOSE_ONLY))
    )


def gate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quality gate as of each load date to show when the data failed or recovered."""
    return replay_gate(read_landed(spark, data_dir))


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five quality checks on the raw landing table, before staging masks any issues."""
    return quality.check_landing(
        read_landed(spark, data_dir), read_master(spark, data_dir)
    )


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landing rows, quarantine invalid ones and return counts per month and verdict."""
    validated_df = validate_rows(
        Warehouse.temporary(spark), read_landed(spark, data_dir)
    )
    return validated_df.groupBy(
        trunc("date", "month").alias("month_start"), "verdict"
    ).agg(count("*").alias("row_count"), count_distinct("ticker").alias("ticker_count"))


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw ticker: row, day and invalid row counts, and its current high watermark."""
    return audits.profile_tickers(read_landed(spark, data_dir))


def approx_landing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct ticker and ticker-day counts landed by month, year and overall."""
    return audits.estimate_coverage(read_landed(spark, data_dir))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's revision history, with the validity period of each version."""
    return audits.build_revision_history(read_landed(spark, data_dir))


def point_in_time_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known close for each requested ticker as of the request time."""
    requests = read_input(spark, data_dir, "run_requests")
    return get_closes_as_of_request(
        requests, filter_valid_rows(read_landed(spark, data_dir))
    )


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored bars with the full extract, reporting mismatches and gaps per ticker."""
    extract = read_input(spark, data_dir, "full_extract")
    return audits.reconcile(read_landed(spark, data_dir), extract)


def master_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed securities without prices and priced securities without master data."""
    return find_coverage_gaps(
        filter_valid_rows(read_landed(spark, data_dir)), read_master(spark, data_dir)
    )


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of business days with no bar, which row-based windows would silently span."""
    return find_calendar_gaps(filter_valid_rows(read_landed(spark, data_dir)))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged closes, a sign of a stale feed that the quality gate misses."""
    return audits.find_stale_runs(read_bars(spark, data_dir, CLOSE_AND_VOLUME))


def wild_return_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each out-of-range return by cause: split, spike, rebound or unexplained."""
    actions = read_input(spark, data_dir, "corporate_actions")
    return audits.classify_outlier_returns(read_bars(spark, data_dir), actions)


def repaired_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's repair and a close that passes the quality gate (null if withheld)."""
    actions = read_input(spark, data_dir, "corporate_actions")
    return repair_bars(read_bars(spark, data_dir), actions).selectExpr(
        "ticker", "trade_date", "close", "close * scale AS repaired_close", "repair"
    )
