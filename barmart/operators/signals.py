"""Derive trading signals from bars and evaluate their performance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    month,
    product,
    row_number,
    stddev_samp,
    try_divide,
    unix_date,
    when,
    year,
)

from barmart.functions.prices import (
    ANNUALIZATION_FACTOR,
    TRADING_DAYS,
    change,
    is_extreme_return,
)
from barmart.functions.windows import (
    preceding_window,
    ticker_date_window,
    cumulative_window,
    ticker_window,
)
from barmart.operators.bars import BAR_KEY
from barmart.operators.metrics import SLOW_SMA_WINDOW, RSI_WINDOW, with_indicators
from barmart.operators.ranking import exact_median, with_group_position
from barmart.operators.sizing import repartition_if_large

# Relative tolerance for comparing averages, so that rounding errors do not trigger a signal.
TOLERANCE = 1e-9

# Conventional bounds of the neutral RSI zone.
OVERSOLD = 30
OVERBOUGHT = 70


def is_above(value_col: str, average_col: str) -> Column:
    return col(value_col) > (1 + TOLERANCE) * col(average_col)


def find_crossovers(bars: DataFrame) -> DataFrame:
    """Find bars where the fast SMA crosses the slow SMA, once the slow window is full."""
    sma_spread = change("sma_20", "sma_50")
    return (
        with_indicators(bars)
        .withColumn(
            "direction",
            when(sma_spread > TOLERANCE, "up").when(sma_spread < -TOLERANCE, "down"),
        )
        .filter((col("bar_no") >= SLOW_SMA_WINDOW) & isnotnull("direction"))
        .withColumn("earlier_side", lag("direction").over(ticker_date_window()))
        .filter("direction <> earlier_side")
        .select(*BAR_KEY, "direction", "close", "sma_20", "sma_50")
    )


def backtest_crossover_rule(bars: DataFrame) -> DataFrame:
    """Compare holding while the fast SMA is above the slow SMA with buy-and-hold, per ticker.

    The signal lags by one bar. Extreme returns indicate a split or a bad tick and count as 0.
    """
    position_cols = {
        "held": lag("signal").over(ticker_date_window()),
        "held_before": lag("signal", 2).over(ticker_date_window()),
        "growth": when(is_extreme_return("daily_return"), 1).otherwise(
            1 + col("daily_return")
        ),
    }
    return (
        with_indicators(bars)
        .withColumn(
            "signal", (col("bar_no") >= SLOW_SMA_WINDOW) & is_above("sma_20", "sma_50")
        )
        .withColumns(position_cols)
        .filter(col("bar_no") > SLOW_SMA_WINDOW)
        .groupBy("ticker")
        .agg(
            count("*").alias("tested_bars"),
            count_if("held").alias("held_bars"),
            count_if(F.expr("held AND NOT held_before")).alias("entries"),
            product(F.expr("IF(held, growth, 1)")).alias("rule_growth"),
            product("growth").alias("hold_growth"),
        )
    )


def aggregate_returns_by_rsi_zone(bars: DataFrame, horizon: int = 5) -> DataFrame:
    """Aggregate forward returns over `horizon` bars by ticker and RSI zone."""
    rsi = col("rsi_14")
    zone = when(rsi < OVERSOLD, "oversold").when(rsi > OVERBOUGHT, "overbought")
    return (
        with_indicators(bars)
        .withColumn(
            "forward",
            change(lead("close", horizon).over(ticker_date_window()), "close"),
        )
        .filter(
            (col("bar_no") > RSI_WINDOW)
            & rsi.isNotNull()
            & ~is_extreme_return("forward")
        )
        .groupBy("ticker", zone.otherwise("neutral").alias("zone"))
        .agg(
            count("*").alias("bars"),
            F.sum("forward").alias("forward_sum"),
            count_if(col("forward") > 0).alias("rises"),
        )
    )


def compute_risk_summary(returns: DataFrame, tail_divisor: int = 20) -> DataFrame:
    """Compute per-ticker annualized return and volatility, Sharpe, tail loss and max drawdown."""
    daily_return = col("daily_return")
    peak = greatest(
        F.max("wealth").over(cumulative_window(ticker_date_window())), lit(1.0)
    )
    return_rank = row_number().over(ticker_window().orderBy(daily_return))
    tail_rank = ceil(count("*").over(ticker_window()) / tail_divisor)
    ann_return = TRADING_DAYS * avg(daily_return)
    ann_vol = ANNUALIZATION_FACTOR * stddev_samp(daily_return)
    return (
        returns.withColumn(
            "wealth",
            product(1 + daily_return).over(cumulative_window(ticker_date_window())),
        )
        .withColumn("drawdown", 1 - col("wealth") / peak)
        .withColumn("tail_return", when(return_rank == tail_rank, daily_return))
        .groupBy("ticker")
        .agg(
            count("*").alias("return_count"),
            ann_return.alias("ann_return"),
            ann_vol.alias("ann_vol"),
            try_divide(ann_return, ann_vol).alias("sharpe"),
            F.max("tail_return").alias("tail_return"),
            F.max("drawdown").alias("max_drawdown"),
        )
        .filter("return_count > 1")
    )


def find_new_highs_and_lows(bars: DataFrame, days: int = 364) -> DataFrame:
    """Find bars that close above or below every close in the preceding `days` calendar days.

    A sliding window would rescan a year of bars for each row. Instead the calendar is split into
    blocks of `days`, so a bar's lookback is a prefix of its own block plus a suffix of the previous
    one. A forward scan covers the prefix. Only bars that set a high or low there become probe rows,
    placed on the first day of their lookback, where a backward scan covers the suffix.
    """
    day, is_probe = col("day"), col("is_probe")
    block_window = Window.partitionBy("ticker", "block")
    forward_window = preceding_window(block_window.orderBy(day))
    backward_window = cumulative_window(block_window.orderBy(day.desc(), is_probe))
    # Negate the close so that max() also finds the low, with ties going to the latest date.
    extremes = {
        "high": F.expr("struct(close AS level, trade_date)"),
        "low": F.expr("struct(-close AS level, trade_date)"),
    }
    is_high = F.expr("close > high.level")
    is_low = F.expr("-close > low.level")
    is_candidate = (day - col("first_day") >= days) & coalesce(
        is_high | is_low, lit(True)
    )
    probe_flags = when(is_candidate, lit([False, True])).otherwise(lit([False]))

    def merge_previous_block(name: str) -> Column:
        return greatest(
            name, F.max(when(~is_probe, extremes[name])).over(backward_window)
        )

    previous_extreme = when(is_high, col("high")).otherwise(col("low"))
    return (
        repartition_if_large(bars, "ticker")
        .withColumn("day", unix_date("trade_date"))
        .withColumn("block", floor(day / days))
        .withColumns(
            {name: F.max(expr).over(forward_window) for name, expr in extremes.items()}
        )
        .withColumn("first_day", F.min(day).over(ticker_window()))
        .withColumn("is_probe", explode(probe_flags))
        .withColumn("day", when(is_probe, day - days).otherwise(day))
        .withColumn("block", floor(day / days))
        .withColumns({name: merge_previous_block(name) for name in extremes})
        .filter(is_probe & (is_high | is_low))
        .select(
            *BAR_KEY,
            when(is_high, "high").otherwise("low").alias("kind"),
            "close",
            F.abs(previous_extreme["level"]).alias("previous_extreme"),
            previous_extreme["trade_date"].alias("previous_date"),
        )
    )


def build_momentum_portfolios(
    monthly_closes: DataFrame, lookback: int = 6
) -> DataFrame:
    """Rank tickers into monthly momentum deciles and compute each decile's median forward return."""

    def lagged_close(months_ago: int) -> Column:
        month_window = ticker_window().orderBy("month_no")
        return F.max("close").over(month_window.rangeBetween(-months_ago, -months_ago))

    scored = (
        monthly_closes.withColumn(
            "month_no", year("month_start") * 12 + month("month_start")
        )
        .select(
            "month_start",
            "ticker",
            change(lagged_close(1), lagged_close(lookback + 1)).alias("momentum"),
            change("close", lagged_close(1)).alias("outcome"),
        )
        .filter("momentum IS NOT NULL")
    )
    portfolio_key = ["month_start", "decile"]
    metrics = (
        with_group_position(scored, ["month_start"], ["momentum", "ticker"])
        .withColumn("decile", F.expr("int(1 + 10 * position DIV group_size)"))
        .unpivot(portfolio_key, ["momentum", "outcome"], "figure", "value")
    )
    medians = (
        with_group_position(metrics, [*portfolio_key, "figure"], ["value"])
        .groupBy(*portfolio_key, "figure", "group_size")
        .agg(exact_median("value").alias("median"))
    )
    return medians.groupBy(*portfolio_key).agg(
        F.max("group_size").alias("ticker_count"),
        F.expr("max(median) FILTER (WHERE figure = 'momentum') AS median_momentum"),
        F.expr("max(median) FILTER (WHERE figure = 'outcome') AS median_outcome"),
    )
