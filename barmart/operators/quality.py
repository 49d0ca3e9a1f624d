"""The five data quality checks, the quality gate that enforces them, and row-level validation."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    trunc,
    upper,
    when,
    zeroifnull,
)

from barmart.errors import QualityError
from barmart.functions.dates import is_weekday
from barmart.functions.prices import (
    change,
    is_valid_price,
    is_extreme_return,
    nan_to_null,
)
from barmart.functions.windows import ticker_date_window
from barmart.operators.bars import BAR_KEY

log = logging.getLogger(__name__)

# Check names, in report order.
CHECKS = (
    "no_null_close",
    "positive_close",
    "no_duplicate_grain",
    "returns_in_sane_range",
    "every_security_has_rows",
)
NULL_CLOSE, NONPOSITIVE_CLOSE, DUPLICATE_GRAIN, WILD_RETURN, WITHOUT_ROWS = CHECKS

SOUND = "ok"


def check_marts(fact_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Run all checks on a fact and dimension in one scan; return check_name, passed and offending.

    Rows are grouped by ticker and month with one counter per day, so only about 1/20 of the rows
    are held in memory and shuffled. Null dates count as day 0.
    """
    duplicate_days_expr = " + ".join(
        f"bigint(count_if(day_no = {day}) > 1)" for day in range(32)
    )
    monthly_df = (
        fact_df.withColumn("day_no", zeroifnull(F.day("trade_date")))
        .groupBy("ticker", trunc("trade_date", "month"))
        .agg(
            *_close_checks(),
            expr(duplicate_days_expr).alias(DUPLICATE_GRAIN),
            count_if(is_extreme_return("daily_return")).alias(WILD_RETURN),
        )
    )
    return _build_report(monthly_df, dimension_df)


def check_landing(landing_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Run all checks on the landing rows to catch errors that staging would hide.

    Every security in the master list is expected to have rows. Returns are computed from the
    daily bars.
    """
    normalized_df = landing_df.select(
        upper("ticker").alias("ticker"),
        to_date("date").alias("trade_date"),
        nan_to_null("close").alias("close"),
        "ingested_at",
    )
    latest_valid_close = F.max(
        when(is_valid_price("close"), struct("ingested_at", "close"))
    )["close"]
    daily_df = normalized_df.groupBy("trade_date", "ticker").agg(
        *_close_checks(),
        (count("*") > 1).cast("long").alias(DUPLICATE_GRAIN),
        latest_valid_close.alias("close"),
    )
    previous_close = expr("lag(close, 1, NULL, true)").over(ticker_date_window())
    extreme_return_flag = is_extreme_return(change("close", previous_close)).cast(
        "long"
    )
    return _build_report(
        daily_df.withColumn(WILD_RETURN, extreme_return_flag), master_df
    )


def enforce_quality_gate(report_df: DataFrame) -> None:
    """Log the five-row report and, if any checks failed, raise one QualityError listing them."""
    checks = report_df.collect()
    for check in checks:
        log.info("check %s found %d offending", check.check_name, check.offending)
    if failures := {
        check.check_name: check.offending for check in checks if not check.passed
    }:
        raise QualityError(failures)


def find_violations(fact_df: DataFrame) -> DataFrame:
    """Find the tickers and days that fail the quality gate in a fact built from staged bars."""

    def summarize_violations(check_name: str, close: Column) -> Column:
        return struct(
            lit(check_name).alias("check_name"),
            count(close).alias("offending_rows"),
            F.min(close).alias("min_close"),
            F.max(close).alias("max_close"),
        )

    close = col("close")
    violations = array(
        summarize_violations(DUPLICATE_GRAIN, close),
        summarize_violations(
            WILD_RETURN, when(is_extreme_return("daily_return"), close)
        ),
    )
    # Filter out valid rows first so the aggregation does not hold an entry for every bar.
    same_day_window = ticker_date_window().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return (
        fact_df.withColumn("repeated", count("*").over(same_day_window) > 1)
        .filter(col("repeated") | is_extreme_return("daily_return"))
        .groupBy(*BAR_KEY)
        .agg(violations.alias("findings"))
        .select(*BAR_KEY, inline("findings"))
        .filter(f"offending_rows > IF(check_name = '{DUPLICATE_GRAIN}', 1, 0)")
        .select("check_name", *BAR_KEY, "offending_rows", "min_close", "max_close")
    )


def with_verdict(landing_df: DataFrame) -> DataFrame:
    """Add `verdict`: the first validation rule that each landing row fails, or 'ok'."""
    failure_conditions = {
        "missing_close": expr("close IS NULL OR abs(close) >= double('inf')"),
        "nonpositive_close": expr("close <= 0"),
        "bad_ticker": expr("ticker IS NULL OR ticker = '' OR ticker <> trim(ticker)"),
        "weekend": ~is_weekday("date"),
        "bad_price": ~(
            is_valid_price("open") & is_valid_price("high") & is_valid_price("low")
        ),
        "bad_range": expr("low > least(open, close) OR high < greatest(open, close)"),
        "bad_volume": expr("volume IS NULL OR volume < 0"),
    }
    failure_reasons = [
        when(condition, name) for name, condition in failure_conditions.items()
    ]
    return landing_df.withColumn("verdict", coalesce(*failure_reasons, lit(SOUND)))


def _close_checks() -> list[Column]:
    return [
        count_if(isnull("close")).alias(NULL_CLOSE),
        count_if(col("close") <= 0).alias(NONPOSITIVE_CLOSE),
    ]


def _build_report(period_counts_df: DataFrame, securities_df: DataFrame) -> DataFrame:
    """Sum the daily or monthly violation counts per check, and count securities with no rows."""
    period_checks = [name for name in CHECKS if name != WITHOUT_ROWS]
    ticker_counts_df = period_counts_df.groupBy("ticker").agg(
        *(F.sum(name).alias(name) for name in period_checks)
    )
    expected_df = securities_df.groupBy("ticker").agg(count("*").alias("expected"))
    totals_df = (
        ticker_counts_df.join(expected_df, "ticker", "full")
        .withColumn(WITHOUT_ROWS, when(isnull(DUPLICATE_GRAIN), col("expected")))
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in CHECKS))
    )
    return totals_df.unpivot([], list(CHECKS), "check_name", "offending").selectExpr(
        "check_name", "offending = 0 AS passed", "offending"
    )
