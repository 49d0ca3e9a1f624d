"""Build daily bars from landing rows: drop invalid closes and keep the latest version per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, struct, to_date, upper

from barmart.functions.prices import PRICE_COLUMNS, is_valid_price, nan_to_null
from barmart.functions.windows import ticker_window
from barmart.operators.sizing import is_large, repartition_if_large
from barmart.operators.skew import HOT_KEY_THRESHOLD, route_by_key_size

BAR_KEY = ["ticker", "trade_date"]

# Tie-breakers for versions with the same `ingested_at`; nulls rank lowest. Any prefix selects the
# same values for its fields as the full ordering, so a job only shuffles the fields it reads.
ALL_FIELDS = ("close", "volume", "open", "high", "low")
CLOSE_AND_VOLUME = ALL_FIELDS[:2]
CLOSE_ONLY = ALL_FIELDS[:1]


def filter_valid_rows(landing_df: DataFrame) -> DataFrame:
    """Keep rows with a valid close and non-null key, uppercasing `ticker` and adding `trade_date`."""
    cleaned_df = _clean_price_rows(landing_df).withColumn("ticker", upper("ticker"))
    return cleaned_df.filter("ticker IS NOT NULL AND trade_date IS NOT NULL")


def get_latest_versions(
    rows: DataFrame,
    fields: Sequence[str] = CLOSE_ONLY,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return the latest ingested row per ticker and day, with `ingested_at` and the given fields.

    The aggregation sorts every row in its task, so large inputs are first repartitioned into
    fixed-size partitions. Keys with more than `hot_key_threshold` versions skip this step and are
    reduced map-side to one row per task. The date comes first in the grouping key because rows
    arrive roughly in date order.
    """
    key_cols = ["trade_date", "ticker"]

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            F.max(struct("ingested_at", *fields)).alias("latest")
        )

    def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
        return deduplicate(repartition_if_large(df, *key_cols))

    if is_large(rows):
        bars = route_by_key_size(
            rows, key_cols, repartition_and_deduplicate, deduplicate, hot_key_threshold
        )
    else:
        bars = deduplicate(rows)
    return bars.select(
        *BAR_KEY, *(f"latest.{name}" for name in (*fields, "ingested_at"))
    )


def build_daily_bars(
    landing_df: DataFrame, fields: Sequence[str] = CLOSE_ONLY
) -> DataFrame:
    """Build exactly one bar per uppercased ticker and day, as the input to the analytics."""
    return get_latest_versions(filter_valid_rows(landing_df), fields)


def stage_bars(landing_df: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Build the staging model: deduplicate by raw ticker and day, then uppercase the ticker.

    Unlike in `build_daily_bars`, tickers that differ only in case each keep their bar. The
    resulting duplicate key is left for the quality gate to report.
    """
    value_cols = [name for name in (*PRICE_COLUMNS, "volume") if name in fields]
    staged_df = get_latest_versions(_clean_price_rows(landing_df), fields)
    return staged_df.select(upper("ticker").alias("ticker"), "trade_date", *value_cols)


def get_recent_bars(bars: DataFrame, days: int) -> DataFrame:
    """Return the bars for each ticker's last `days` dates. Spark drops most others pre-shuffle."""
    recency_rank = dense_rank().over(ticker_window().orderBy(desc("trade_date")))
    return (
        bars.withColumn("_age", recency_rank).filter(col("_age") <= days).drop("_age")
    )


def get_priced_tickers(landing_df: DataFrame) -> DataFrame:
    """Return the distinct uppercased tickers that have at least one bar."""
    return filter_valid_rows(landing_df).select("ticker").distinct()


def filter_to_date_range(landing_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Filter landing rows to the inclusive `trade_date` range of `versions_df`.

    Extracts have a short lookback, so most of the landing table is never shuffled.
    """
    min_date, max_date = (
        versions_df.agg(agg_func("trade_date")).scalar() for agg_func in (F.min, F.max)
    )
    return landing_df.filter(to_date("date").between(min_date, max_date))


def compact(landing_df: DataFrame) -> DataFrame:
    """Deduplicate by raw ticker and day, keeping the row that staging would select, unmodified.

    If a day has only invalid rows, the latest is kept so the error remains auditable.
    """
    sort_key = struct(
        is_valid_price("close").alias("valid"),
        "ingested_at",
        *(nan_to_null(name) if name in PRICE_COLUMNS else name for name in ALL_FIELDS),
        "date",
        *PRICE_COLUMNS,
    )
    deduplicated_df = landing_df.groupBy(to_date("date"), "ticker").agg(
        F.max(sort_key).alias("kept")
    )
    return deduplicated_df.select("ticker", "kept.*").select(landing_df.columns)


def _clean_price_rows(landing_df: DataFrame) -> DataFrame:
    cleaned_cols = {name: nan_to_null(name) for name in ("open", "high", "low")}
    return landing_df.filter(is_valid_price("close")).withColumns(
        {"trade_date": to_date("date"), **cleaned_cols}
    )
