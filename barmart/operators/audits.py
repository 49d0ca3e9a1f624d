"""Audits of landed data: profiling, revision history, reconciliation and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    size,
    struct,
    to_date,
    trunc,
    upper,
    when,
    xxhash64,
)

from barmart.functions.prices import change, is_valid_price, is_extreme_return
from barmart.functions.windows import ticker_date_window, cumulative_window
from barmart.operators.bars import BAR_KEY, filter_valid_rows, filter_to_date_range
from barmart.operators.metrics import with_returns
from barmart.operators.sizing import repartition_if_large
from barmart.operators.timeline import build_version_history

# 2 ** 14 registers give a relative standard error of 0.8 %.
_HLL_LG_CONFIG_K = 14


def profile_tickers(landed: DataFrame) -> DataFrame:
    """Return row, day and invalid-row counts and the high-water mark per raw source ticker."""
    profile = landed.groupBy("ticker").agg(
        count("*").alias("row_count"),
        size(collect_set(to_date("date"))).cast("long").alias("day_count"),
        count_if(~is_valid_price("close")).alias("invalid_rows"),
        F.max("date").alias("high_mark"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return profile.withColumn(
        "row_share", col("row_count") / landed.agg(count("*")).scalar()
    )


def estimate_coverage(landed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and ticker-days per month, per year and overall.

    The table is scanned once into monthly HyperLogLog sketches, then merged for longer periods.
    """
    ticker, day = upper("ticker"), to_date("date")
    monthly_sketches = landed.groupBy(trunc(day, "month").alias("first_day")).agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64(ticker), _HLL_LG_CONFIG_K).alias("tickers"),
        hll_sketch_agg(xxhash64(ticker, day), _HLL_LG_CONFIG_K).alias("bars"),
    )
    labels = "array(date_format(first_day, 'yyyy-MM'), date_format(first_day, 'yyyy'), 'ALL')"
    return (
        monthly_sketches.selectExpr("*", f"explode({labels}) AS period_label")
        .groupBy("period_label")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("approx_tickers"),
            hll_sketch_estimate(hll_union_agg("bars")).alias("approx_bars"),
        )
    )


def build_revision_history(landed: DataFrame) -> DataFrame:
    """Return every version of each bar's close and volume, with its ingestion-time interval."""
    records = filter_valid_rows(landed).selectExpr(
        *BAR_KEY,
        "ingested_at AS valid_from",
        "0 AS priority",
        "struct(close, volume) AS state",
    )
    return build_version_history(records, BAR_KEY).selectExpr(
        *BAR_KEY,
        "version_no",
        "state.*",
        "valid_from AS known_from",
        "valid_to AS known_to",
    )


def reconcile(landed: DataFrame, extract: DataFrame) -> DataFrame:
    """Compare stored closes with a new extract per ticker, over the extract's date range."""
    extract_bars = filter_valid_rows(extract)
    stored_bars = filter_valid_rows(filter_to_date_range(landed, extract_bars))
    version = struct("ingested_at", "close")
    latest_closes = (
        stored_bars.withColumn("stored", version)
        .unionByName(
            extract_bars.withColumn("fresh", version), allowMissingColumns=True
        )
        .groupBy("trade_date", "ticker")
        .agg(expr("max(stored).close AS stored"), expr("max(fresh).close AS fresh"))
    )
    return latest_closes.groupBy("ticker").agg(
        expr("count_if(stored = fresh) AS equal_days"),
        expr("count_if(stored <> fresh) AS differing_days"),
        expr("count_if(fresh IS NULL) AS only_stored"),
        expr("count_if(stored IS NULL) AS only_fresh"),
        F.max(F.abs(change("stored", "fresh"))).alias("max_gap"),
    )


def find_stale_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least `min_bars` consecutive bars with the same close."""
    close_changed = ~col("close").eqNullSafe(lag("close").over(ticker_date_window()))
    matches_next = col("close").eqNullSafe(lead("close").over(ticker_date_window()))
    # Most runs are a single bar, so filter those out first to keep the aggregation state small.
    return (
        repartition_if_large(bars, "ticker")
        .withColumns(
            {
                "moved_on": when(close_changed, col("trade_date")),
                "alone": close_changed & ~matches_next,
            }
        )
        .filter(~col("alone") | lit(min_bars <= 1))
        .withColumn(
            "run_start", F.max("moved_on").over(cumulative_window(ticker_date_window()))
        )
        .groupBy("ticker", "run_start")
        .agg(
            F.max("trade_date").alias("run_end"),
            count("*").alias("bar_count"),
            F.max("close").alias("close"),
            expr("count_if(volume > 0) AS traded_bars"),
        )
        .filter(col("bar_count") >= min_bars)
    )


def classify_outlier_returns(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Classify the `cause` of each extreme return as split, spike, rebound or unexplained."""
    close_lag_2 = lag("close", 2).over(ticker_date_window())
    window_columns = {
        "previous_date": lag("trade_date").over(ticker_date_window()),
        "is_spike": ~is_extreme_return(
            change(lead("close").over(ticker_date_window()), "previous_close")
        ),
        "is_rebound": is_extreme_return(change("previous_close", close_lag_2))
        & ~is_extreme_return(change("close", close_lag_2)),
    }
    split_days = (
        actions.filter("action_type = 'split'")
        .groupBy(upper("ticker").alias("ticker"))
        .agg(collect_set("ex_date").alias("split_days"))
    )
    return (
        with_returns(bars)
        .withColumns(window_columns)
        .filter(is_extreme_return("daily_return"))
        .join(split_days, "ticker", "left")
        .selectExpr(
            *BAR_KEY,
            "daily_return",
            """CASE WHEN exists(split_days, d -> d > previous_date AND d <= trade_date) THEN 'split'
                    WHEN is_spike THEN 'spike'
                    WHEN is_rebound THEN 'rebound'
                    ELSE 'unexplained' END AS cause""",
        )
    )


def audit_layout(stored_fact: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Return monthly fact table statistics, including the rows out of sort order within a file.

    `stored_fact` must be read directly from its files so that `_metadata` is available.
    """
    file_window = Window.partitionBy("file").orderBy("place")
    sort_key = struct(*sort_columns)
    rows = stored_fact.selectExpr(
        "*", "_metadata.file_path file", "_metadata.row_index place"
    )
    return (
        repartition_if_large(rows, "file")
        .withColumn("misplaced", sort_key < lag(sort_key).over(file_window))
        .groupBy(trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").alias("fact_rows"),
            count("daily_return").alias("return_rows"),
            count_distinct("ticker").alias("ticker_count"),
            F.min("ticker").alias("first_ticker"),
            F.max("ticker").alias("last_ticker"),
            F.max("trade_date").alias("last_date"),
            count_if("misplaced").alias("misplaced_rows"),
        )
    )
