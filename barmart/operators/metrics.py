"""Returns and indicators for the daily fact table. All of them share one shuffle by ticker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    ln,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from barmart.functions.prices import (
    ANNUALIZATION_FACTOR,
    change,
    is_extreme_return,
    relative_strength,
)
from barmart.functions.windows import ticker_date_window, cumulative_window
from barmart.operators.bars import BAR_KEY
from barmart.operators.rolling import (
    moving_mean,
    moving_sum,
    series_window,
    sum_squared_deviations,
    with_moving_sums,
    with_exponential_smoothing,
)
from barmart.operators.sizing import repartition_if_large

# Window lengths in rows for the two moving averages, volatility and RSI.
FAST_SMA_WINDOW = 20
SLOW_SMA_WINDOW = 50
VOLATILITY_WINDOW = 20
RSI_WINDOW = 14

# Decay factor for exponentially weighted variance: the weight of the previous value.
VARIANCE_DECAY = 0.94

INDICATORS = ("sma_20", "sma_50", "ann_vol_20", "rsi_14")
METRIC_COLUMNS = (*BAR_KEY, "close", "daily_return", *INDICATORS)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add a 1-based `bar_no` and returns relative to `previous_close`, ignoring date gaps.

    `daily_return` and `log_return` are null on a ticker's first row. `gain` and `loss` are the
    positive and absolute negative parts of the return; both are 0 on the first row.
    """
    window = series_window(bars)
    daily_return = change("close", "previous_close")
    zero = lit(0.0)
    numbered_df = repartition_if_large(bars, "ticker").selectExpr(
        "*",
        f"row_number() OVER ({window}) AS bar_no",
        f"lag(close) OVER ({window}) AS previous_close",
    )
    return numbered_df.withColumns(
        {
            "daily_return": daily_return,
            "log_return": ln(try_divide("close", "previous_close")),
            "gain": greatest(daily_return, zero),
            "loss": greatest(zero - daily_return, zero),
        }
    )


def compute_returns(bars: DataFrame) -> DataFrame:
    """Compute returns and drop bars with a null `daily_return`."""
    return with_returns(bars).filter("daily_return IS NOT NULL")


def compute_valid_returns(bars: DataFrame) -> DataFrame:
    """Compute returns for statistics, excluding out-of-range values from splits and bad ticks."""
    return (
        with_returns(bars)
        .filter(~is_extreme_return("daily_return"))
        .select(*BAR_KEY, "daily_return")
    )


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add returns, moving averages, annualised volatility and RSI.

    Windows are row-based, include the current row and are partial at the start of a ticker's
    history. Indicators that the caller does not select are pruned from the plan.
    """
    daily_return = zeroifnull("daily_return")
    sums_df = with_moving_sums(
        with_returns(bars).withColumns(
            {"move": daily_return, "square": daily_return * daily_return}
        ),
        {
            "close": [FAST_SMA_WINDOW, SLOW_SMA_WINDOW],
            "move": [VOLATILITY_WINDOW],
            "square": [VOLATILITY_WINDOW],
            "gain": [RSI_WINDOW],
            "loss": [RSI_WINDOW],
        },
    )
    gains, losses = (moving_sum(name, RSI_WINDOW) for name in ("gain", "loss"))
    return sums_df.select(
        *bars.columns,
        "bar_no",
        "daily_return",
        "log_return",
        moving_mean("close", FAST_SMA_WINDOW).alias("sma_20"),
        moving_mean("close", SLOW_SMA_WINDOW).alias("sma_50"),
        moving_volatility(least(col("bar_no") - 1, lit(VOLATILITY_WINDOW))).alias(
            "ann_vol_20"
        ),
        relative_strength(gains, losses).alias("rsi_14"),
    )


def moving_volatility(count: Column) -> Column:
    """Compute annualised volatility of `count` returns from moving sums of `move` and `square`."""
    sum_squares, total = (
        moving_sum(name, VOLATILITY_WINDOW) for name in ("square", "move")
    )
    variance = sum_squared_deviations(sum_squares, total, count) / (count - 1)
    return when(count > 1, ANNUALIZATION_FACTOR * sqrt(variance))


def build_daily_fact(staged_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Build the daily fact table: every staged bar with its security ID, returns and indicators."""
    metrics_df = with_indicators(staged_df.select(*BAR_KEY, "close", "volume"))
    return metrics_df.join(
        dimension_df.select("ticker", "security_id"), "ticker", "left"
    ).select(
        "security_id",
        *BAR_KEY,
        "close",
        "volume",
        "daily_return",
        "log_return",
        *INDICATORS,
    )


def compute_wilder_rsi(bars: DataFrame) -> DataFrame:
    """Compute RSI with Wilder's smoothing, starting at each ticker's 14th return.

    The averages are seeded with simple means over the first 14 returns. Each later update weights
    the previous value by 13/14.
    """
    return_no = col("bar_no") - 1

    def build_smoothing_term(name: str) -> Column:
        seed_sum = when(
            return_no == RSI_WINDOW,
            F.sum(name).over(cumulative_window(ticker_date_window())),
        )
        return seed_sum.otherwise(col(name)) / RSI_WINDOW

    terms = {
        "avg_gain": build_smoothing_term("gain"),
        "avg_loss": build_smoothing_term("loss"),
    }
    seeded_df = with_returns(bars).withColumns(terms).filter(return_no >= RSI_WINDOW)
    smoothed_df = with_exponential_smoothing(
        seeded_df, dict.fromkeys(terms, 1 - 1 / RSI_WINDOW)
    )
    rsi = relative_strength(col("avg_gain"), col("avg_loss"))
    return smoothed_df.select(*BAR_KEY, *terms, rsi.alias("rsi_14"))


def compute_exponential_indicators(bars: DataFrame) -> DataFrame:
    """Compute EMAs and EWMA volatility, each seeded with its first observation."""
    decays = {
        "ema_20": 1 - 2 / (FAST_SMA_WINDOW + 1),
        "ema_50": 1 - 2 / (SLOW_SMA_WINDOW + 1),
        "variance": VARIANCE_DECAY,
    }

    def build_smoothing_term(name: str, value: Column, first_bar: int) -> Column:
        weight = when(col("bar_no") == first_bar, 1.0).otherwise(1 - decays[name])
        return (weight * value).alias(name)

    terms_df = with_returns(bars).select(
        *BAR_KEY,
        "bar_no",
        build_smoothing_term("ema_20", col("close"), first_bar=1),
        build_smoothing_term("ema_50", col("close"), first_bar=1),
        build_smoothing_term("variance", col("daily_return") ** 2, first_bar=2),
    )
    volatility = (ANNUALIZATION_FACTOR * sqrt("variance")).alias("ewma_vol")
    return with_exponential_smoothing(terms_df, decays).select(
        *BAR_KEY, "ema_20", "ema_50", volatility
    )
