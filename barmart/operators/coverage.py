"""Business-day coverage and gap detection for each ticker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lead,
    posexplode_outer,
    sort_array,
)

from barmart.functions.dates import weekday_date, weekday_number
from barmart.functions.windows import ticker_window
from barmart.sources.scratch import materialize


def compute_covered_spans(versions_df: DataFrame) -> DataFrame:
    """Return each ticker's spans of consecutive business days with a bar (gaps and islands).

    A ticker's history reduces to a few rows, each with the business-day numbers `first` and `last`
    and the ticker's `last_date`. A ticker with only weekend bars gets one row with null bounds.
    """
    # Each ticker's set of days is bounded by the calendar and is aggregated map-side.
    business_days = sort_array(collect_set(weekday_number("trade_date")))
    return (
        versions_df.groupBy("ticker")
        .agg(F.max("trade_date").alias("last_date"), business_days.alias("days"))
        .select("ticker", "last_date", posexplode_outer("days").alias("place", "day"))
        .groupBy("ticker", "last_date", col("day") - col("place"))
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .select("ticker", "last_date", "first", "last")
    )


def find_calendar_gaps(versions_df: DataFrame) -> DataFrame:
    """Find ranges of missing business days between each ticker's first bar and the table's last."""
    spans_df = materialize(compute_covered_spans(versions_df).drop("last_date"))
    end_exclusive = spans_df.agg(F.max("last") + 1).scalar()
    next_span_start = lead("first").over(ticker_window().orderBy("first"))
    return (
        spans_df.withColumns(
            {"first_missing": col("last") + 1, "next_covered": next_span_start}
        )
        .withColumn("resumed", coalesce("next_covered", end_exclusive))
        .filter("resumed > first_missing")
        .select(
            "ticker",
            weekday_date(col("first_missing")).alias("gap_start"),
            weekday_date(col("resumed") - 1).alias("gap_end"),
            expr("bigint(resumed - first_missing) AS missing_days"),
            isnull("next_covered").alias("is_open"),
        )
    )
