"""Sector metrics, aggregated in stages to handle skew: one sector may hold most securities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    expr,
    last,
    lit,
    percentile_approx,
    trunc,
    year,
)

from barmart.functions.dates import utc_date
from barmart.functions.prices import is_extreme_return
from barmart.functions.windows import cumulative_window, ticker_window
from barmart.operators.bars import BAR_KEY
from barmart.operators.metrics import with_indicators
from barmart.operators.ranking import exact_median, with_group_position
from barmart.operators.securities import sector_or_unknown, with_sector
from barmart.operators.signals import is_above, aggregate_returns_by_rsi_zone

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def with_point_in_time_sector(
    bars: DataFrame, securities: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the ticker's sector as of the start of each bar's trade date (UTC).

    Sector changes are deduplicated to the latest per day, then unioned and sorted with the bars.
    """
    effective_date = date_add(utc_date("changed_at"), 1).alias("trade_date")
    daily_changes = changes.groupBy("ticker", effective_date).agg(
        expr("max(struct(changed_at, change_id, sector)).sector AS sector")
    )
    assignments = daily_changes.unionByName(
        securities.select("ticker", "sector"), allowMissingColumns=True
    )
    events = bars.withColumn("is_bar", lit(True)).unionByName(
        assignments.select(*BAR_KEY, sector_or_unknown(), lit(False).alias("is_bar")),
        allowMissingColumns=True,
    )
    as_of_window = cumulative_window(ticker_window().orderBy("trade_date", "is_bar"))
    latest_sector = sector_or_unknown(
        last("sector", ignorenulls=True).over(as_of_window)
    )
    return events.withColumn("sector", latest_sector).filter("is_bar").drop("is_bar")


def roll_up_turnover(bars: DataFrame) -> DataFrame:
    """Aggregate traded value by sector and month with all subtotals. Requires a `sector` column."""
    by_ticker_month = bars.groupBy(
        "ticker", "sector", trunc("trade_date", "month").alias("month")
    )
    partial_totals = by_ticker_month.agg(
        count("*").alias("bars"),
        expr("sum(IF(volume > 0, close * volume, 0D)) AS value"),
    )
    totals = partial_totals.cube("sector", "month").agg(
        expr(
            "array('sector_month', 'sector', 'month', 'total')[grouping_id()] AS grain"
        ),
        F.sum("bars").alias("bar_count"),
        count_distinct("ticker").alias("ticker_count"),
        F.sum("value").alias("turnover"),
    )
    return totals.selectExpr(
        "grain",
        "coalesce(sector, 'ALL') AS sector",
        "coalesce(date_format(month, 'yyyy-MM'), 'ALL') AS trade_month",
        "bar_count",
        "ticker_count",
        "turnover",
    )


def compute_breadth(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute market breadth per sector and day.

    Includes advancers, decliners, mean and exact median return, and closes above the 50-day SMA.
    """
    returns = (
        with_indicators(bars)
        .filter(~is_extreme_return("daily_return"))
        .select(*BAR_KEY, "daily_return", is_above("close", "sma_50").alias("above"))
    )
    group_cols = ["sector", "trade_date"]
    ranked = with_group_position(
        with_sector(returns, securities).drop("ticker"), group_cols, ["daily_return"]
    )
    return ranked.groupBy(*group_cols).agg(
        count("*").alias("ticker_count"),
        expr("count_if(daily_return > 0) AS advancers"),
        expr("count_if(daily_return < 0) AS decliners"),
        avg("daily_return").alias("mean_return"),
        exact_median("daily_return").alias("median_return"),
        count_if("above").alias("above_sma_50"),
    )


def compute_rsi_forward_returns(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Aggregate forward returns by sector and RSI zone (oversold, neutral or overbought)."""
    zone_stats = with_sector(aggregate_returns_by_rsi_zone(bars), securities)
    return zone_stats.groupBy("sector", "zone").agg(
        F.sum("bars").alias("bar_count"),
        expr("sum(forward_sum) / sum(bars) AS mean_forward"),
        expr("sum(rises) / sum(bars) AS up_share"),
    )


def estimate_quantiles(returns: DataFrame) -> DataFrame:
    """Compute approximate return quantiles per sector and year. Requires a `sector` column."""
    approx_quantiles = percentile_approx(
        "daily_return", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    yearly_stats = returns.groupBy(
        "sector", year("trade_date").alias("trade_year")
    ).agg(count("*").alias("return_count"), approx_quantiles.alias("estimates"))
    quantile_cols = [
        col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return yearly_stats.select("sector", "trade_year", "return_count", *quantile_cols)
