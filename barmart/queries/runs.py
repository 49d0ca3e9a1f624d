"""End-to-end warehouse runs, each summarised from its output tables."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, max_by, upper

from barmart.errors import QualityError
from barmart.operators.factor import FACTOR_SCHEMA
from barmart.operators.ranking import with_row_number
from barmart.operators.reports import movers_sort_order
from barmart.plans import live_feed, recovery, refresh, reporting, schedule
from barmart.queries.inputs import read_extract, read_landed, read_master
from barmart.queries.marts import FEATURED_TICKER
from barmart.sources.inputs import empty_frame, input_path, read_input
from barmart.sources.schemas import LANDING
from barmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the row count, quality gate result and beta per security."""
    warehouse = Warehouse.temporary(spark)
    gate_passed = _run_warehouse_job(
        warehouse, data_dir, "full_extract", full_refresh=True
    )
    return _run_summary(warehouse, gate_passed).select(
        "security_id",
        "ticker",
        "sector",
        "fact_rows",
        "gate_passed",
        "beta",
        "alpha_daily",
        "ann_alpha",
    )


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly incremental job on top of the full extract.

    Return the row count, latest date, quality gate result and beta per security.
    """
    warehouse = Warehouse.temporary(spark)
    warehouse.landing.adopt(input_path(data_dir, "full_extract"), LANDING)
    gate_passed = _run_warehouse_job(warehouse, data_dir, "nightly_extracts")
    return _run_summary(warehouse, gate_passed).select(
        "ticker", "fact_rows", "last_date", "gate_passed", "beta"
    )


def failed_gate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a published warehouse with suspect data; return each output's row count and source.

    If the second run fails the quality gate, the factor table and exports remain those of the
    first run.
    """
    warehouse = Warehouse.temporary(spark)
    for extract in ("full_extract", "raw_prices"):
        _run_warehouse_job(warehouse, data_dir, extract, full_refresh=True)

    def summarize_output(
        name: str, source: str | None, read: Callable[[], DataFrame]
    ) -> DataFrame:
        df = read() if source else spark.range(0)
        return df.select(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            lit(source).cast("string").alias("written_by"),
        )

    tables = [
        summarize_output(name, t.tag("source"), t.read)
        for name, t in warehouse.tables.items()
    ]
    exports = [
        summarize_output(f"export_{name}", e.source(), e.read)
        for name, e in warehouse.exports.items()
    ]
    return reduce(DataFrame.unionByName, tables + exports)


def scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekday job, injecting one failure after the staging write to exercise retries."""
    pending_failures = {"staging"}

    def fail_once(table: str) -> None:
        if table in pending_failures:
            pending_failures.remove(table)
            raise InterruptedError(f"drill: stopped after writing {table}")

    warehouse = Warehouse.temporary(spark)
    paths = (input_path(data_dir, name) for name in ("raw_prices", "security_master"))
    schedule.run_weekday_job(warehouse, *paths, retry_delay=0, on_written=fail_once)
    landing_by_ticker = warehouse.landing.read().groupBy(
        upper("ticker").alias("ticker")
    )
    return (
        _security_summary(warehouse)
        .join(landing_by_ticker.agg(count("*").alias("landed_rows")), "ticker")
        .select(
            "security_id",
            "ticker",
            "security_name",
            "landed_rows",
            "fact_rows",
            "first_date",
            "last_date",
        )
    )


def repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild from repaired bars after a quality gate failure and summarise repairs per ticker."""
    warehouse = Warehouse.temporary(spark)
    warehouse.landing.adopt(input_path(data_dir, "raw_prices"), LANDING)
    actions = read_input(spark, data_dir, "corporate_actions")
    master = read_master(spark, data_dir)
    gate_passed = _passes_gate(
        partial(recovery.run_repaired, warehouse, actions, master)
    )
    output_dfs = (
        warehouse.fact.read().select("ticker", "close", "daily_return"),
        warehouse.table(recovery.WITHHELD_BARS).read().select("ticker", "repair"),
        warehouse.table(recovery.LEVEL_CHANGES).read().select("ticker", "cause"),
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), output_dfs
    )
    return combined_df.groupBy("ticker").agg(
        count("close").alias("fact_rows"),
        count("repair").alias("withheld_bars"),
        expr("count_if(cause = 'level_break') AS levelled_jumps"),
        avg("close").alias("mean_close"),
        F.max(F.abs("daily_return")).alias("max_abs_return"),
        lit(gate_passed).alias("gate_passed"),
    )


def live_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the live feed; return feed state and row counts per polled ticker."""
    warehouse = Warehouse.temporary(spark)
    responses = read_input(spark, data_dir, "feed_responses")
    master = read_master(spark, data_dir)
    gate_passed = _passes_gate(
        partial(live_feed.run_from_feed, warehouse, responses, master)
    )
    landing_counts = (
        warehouse.landing.read().groupBy("ticker").agg(count("*").alias("landed_rows"))
    )
    agg_exprs = count("*").alias("fact_rows"), max_by("close", "trade_date").alias(
        "last_close"
    )
    fact_stats = warehouse.fact.read().groupBy("ticker").agg(*agg_exprs)
    return (
        warehouse.table(live_feed.FEED_STATES)
        .read()
        .join(landing_counts, "ticker", "left")
        .join(fact_stats, "ticker", "left")
        .fillna(0, ["landed_rows", "fact_rows"])
        .withColumn("gate_passed", lit(gate_passed))
    )


def requested_universe_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's quality gate result and betas against its own equal-weight market."""
    requests = read_input(spark, data_dir, "run_requests")
    landing_df = read_landed(spark, data_dir)
    return reporting.serve_requests(Warehouse.temporary(spark), landing_df, requests)


def request_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run request's status and the number of bars matching its tickers and dates."""
    requests = read_input(spark, data_dir, "run_requests")
    landing_df = read_landed(spark, data_dir)
    return reporting.size_requests(Warehouse.temporary(spark), landing_df, requests)


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movers and pairs reports from the full extract's marts and return their rows."""
    reports = reporting.write_reports(_build_marts(spark, data_dir), FEATURED_TICKER)
    movers = with_row_number(reports.movers, movers_sort_order(), "line_no").selectExpr(
        "'movers' AS report",
        "line_no",
        "ticker",
        "NULL AS other_ticker",
        "pct_change AS figure",
    )
    pairs = reports.pairs.selectExpr(
        "'pairs'", "pair_rank", "ticker_a", "ticker_b", "return_corr"
    )
    return movers.union(pairs)


def printed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the full extract's top movers and most correlated pairs, and return the lines."""
    return reporting.print_report(_build_marts(spark, data_dir), FEATURED_TICKER)


def _build_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.landing.adopt(input_path(data_dir, "full_extract"), LANDING)
    refresh.build_models(warehouse, read_master(spark, data_dir))
    return warehouse


def _run_warehouse_job(
    warehouse: Warehouse, data_dir: str, extract: str, full_refresh: bool = False
) -> bool:
    """Run the warehouse job on one input table and return whether the quality gate passed."""
    spark = warehouse.spark
    extract_df = read_extract(spark, data_dir, extract)
    master = read_master(spark, data_dir)
    options = {"full_refresh": full_refresh, "source": extract}
    return _passes_gate(partial(refresh.run, warehouse, extract_df, master, **options))


def _passes_gate(job: Callable[[], None]) -> bool:
    try:
        job()
    except QualityError as error:
        log.warning("the run was stopped: %s", error)
        return False
    return True


def _security_summary(warehouse: Warehouse) -> DataFrame:
    facts_by_ticker = warehouse.fact.read().groupBy("ticker")
    fact_stats = facts_by_ticker.agg(
        count("*").alias("fact_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return warehouse.dimension.read().join(fact_stats, "ticker")


def _run_summary(warehouse: Warehouse, gate_passed: bool) -> DataFrame:
    factor = (
        warehouse.factor.read()
        if gate_passed
        else empty_frame(warehouse.spark, FACTOR_SCHEMA)
    )
    securities = _security_summary(warehouse).withColumn(
        "gate_passed", lit(gate_passed)
    )
    return securities.join(factor, "ticker", "left")
