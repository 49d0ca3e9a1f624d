"""Analyst reports built from the marts: top movers and price series."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, format_string, lit, row_number

from barmart.operators.ranking import with_row_number
from barmart.operators.securities import with_sector

MOVER_COLUMNS = ("ticker", "sector", "trade_date", "pct_change", "close", "rsi_14")

# Width and number format of each column in the report's mover and pair sections.
_MOVER_FORMATS = dict(
    zip(MOVER_COLUMNS, ("-10s", "-24s", "-10s", "10.2f", "12.2f", "6.1f"))
)
_PAIR_FORMATS = {"ticker_a": "-10s", "ticker_b": "-10s", "return_corr": "11.3f"}


def movers_sort_order() -> list[Column]:
    """Return the sort order for movers: absolute return descending, nulls last."""
    return [F.abs("daily_return").desc_nulls_last(), asc("ticker"), asc("close")]


def filter_latest_day(df: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Filter to the latest trade date. A `calendar` with the same dates may be cheaper to scan."""
    latest_date = (
        (df if calendar is None else calendar).agg(F.max("trade_date")).scalar()
    )
    return df.filter(col("trade_date") == latest_date)


def movers(day_facts: DataFrame, securities: DataFrame) -> DataFrame:
    """Select report columns from one day's facts, plus the unrounded `daily_return` for sorting."""
    return with_sector(day_facts, securities).selectExpr(
        "ticker",
        "sector",
        "trade_date",
        "round(100 * daily_return, 2) AS pct_change",
        "round(close, 2) AS close",
        "round(rsi_14, 1) AS rsi_14",
        "daily_return",
    )


def format_report_lines(mover_rows: DataFrame, pair_rows: DataFrame) -> DataFrame:
    """Format movers and pairs as numbered text lines, with a title and header per section."""
    pair_rows = pair_rows.selectExpr(
        "*", "ticker_a AS ticker", "ticker_b AS other_ticker"
    )
    mover_section = _format_section("Top movers", "mover", _MOVER_FORMATS, mover_rows)
    pair_section = _format_section(
        "Most correlated pairs", "pair", _PAIR_FORMATS, pair_rows
    )
    lines = mover_section.withColumn("section", lit(1)).unionByName(
        pair_section.withColumn("section", lit(2)), allowMissingColumns=True
    )
    order_by = ["section", "place", "pair_rank", *movers_sort_order()]
    numbered = with_row_number(lines, order_by, "line_no")
    return numbered.select("line_no", "line_kind", "ticker", "other_ticker", "line")


def rank_movers_by_sector(returns: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` movers by absolute return for each sector and day.

    Spark applies the rank limit both before and after the shuffle, so a large sector costs at
    most `top_n` rows per task.
    """
    rank_window = Window.partitionBy("trade_date", "sector").orderBy(
        *movers_sort_order()
    )
    return (
        returns.withColumn("mover_rank", row_number().over(rank_window))
        .filter(col("mover_rank") <= top_n)
        .select("trade_date", "sector", "mover_rank", "ticker", "close", "daily_return")
    )


def rank_top_movers(returns: DataFrame, securities: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` movers by absolute return, with their rank and sector."""
    top_movers = (
        returns.filter("daily_return IS NOT NULL")
        .orderBy(*movers_sort_order())
        .limit(top_n)
    )
    rank = row_number().over(
        Window.partitionBy("trade_date").orderBy(*movers_sort_order())
    )
    return with_sector(top_movers.withColumn("mover_rank", rank), securities).select(
        "mover_rank", "ticker", "sector", "trade_date", "close", "daily_return"
    )


def get_ticker_series(fact: DataFrame, ticker: str) -> DataFrame:
    """Return one ticker's closes and moving averages in date order."""
    rows = fact.filter(col("ticker") == ticker)
    return rows.select("trade_date", "close", "sma_20", "sma_50").orderBy(
        "trade_date", "close"
    )


def _format_section(
    title: str, line_kind: str, formats: dict[str, str], rows: DataFrame
) -> DataFrame:
    """Format a title, a header and one line per row. Overlong values are not truncated."""
    header = "  ".join(
        f"%{spec[:-1].split('.')[0]}s" % name for name, spec in formats.items()
    )
    heading = rows.sparkSession.sql(
        "SELECT stack(2, 0, 'title', :title, 1, 'header', :header) AS (place, line_kind, line)",
        {"title": f"=== {title} ===", "header": header},
    )
    # A numeric format would truncate the string "null", so null numbers are printed as NaN.
    values = (
        (
            coalesce(name, lit(math.nan))
            if spec.endswith("f")
            else col(name).cast("string")
        )
        for name, spec in formats.items()
    )
    line = format_string("  ".join(f"%{spec}" for spec in formats.values()), *values)
    body = rows.withColumns(
        {"place": lit(2), "line_kind": lit(line_kind), "line": line}
    )
    return body.unionByName(heading, allowMissingColumns=True)
