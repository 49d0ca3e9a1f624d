"""Detect anomalous bars that pass the fixed return threshold.

Normal behaviour differs by security: a 15 % move is news for one and a bad tick for another.
Per-security baselines for returns, overnight gaps, ranges and volumes are therefore estimated from
medians and quartiles, which are robust to outliers. Short histories are shrunk towards the pooled
baselines of all securities.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    ln,
    percentile,
    struct,
    try_divide,
    when,
)

from barmart.functions.dates import weekday_on_or_before
from barmart.functions.prices import is_extreme_return, price_or_null
from barmart.functions.windows import (
    ticker_date_window,
    cumulative_window,
    ticker_window,
)
from barmart.operators.bars import BAR_KEY
from barmart.operators.metrics import with_returns
from barmart.operators.reshaping import adjust_for_actions
from barmart.sources.scratch import materialize

# Robust z-score threshold for each fault type.
SPIKE_LIMIT = 7.0
SHIFT_LIMIT = 6.0
GAP_LIMIT = 12.0
RANGE_LIMIT = 6.0
VOLUME_LIMIT = 8.0

# A run of unchanged closes is stale if its probability of occurring by chance is below this.
STALE_PRICE_PROBABILITY = 1e-6

# Weight of the pooled baselines, as an equivalent number of a security's own bars.
PRIOR_WEIGHT_BARS = 10

# One move explains or reverses another if the residual is below this fraction of the latter.
_REMAINDER = 1 / 3

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# The features that get a baseline, each with a lower bound on its spread.
_MIN_SPREADS = {"move": 0.002, "gap": 0.001, "span": 0.1, "activity": 0.1}


def flag_bad_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return anomalous bars without an extreme return, each with its highest-scoring `fault`.

    `score` is a multiple of that fault's threshold, so it is at least 1. Moves explained by a
    reported split or dividend are not flagged, and missing or invalid values are handled by
    `quality.with_verdict`. The fault types are:

    - spike: the close jumps and reverts on the next bar
    - level_shift: the whole bar opens at a new level and stays there, as after an unreported split
    - close_outside_range: the close lies well outside the bar's own high and low
    - wide_range: high and low are implausibly far apart
    - odd_volume: the volume is off by orders of magnitude
    - stuck_price: the close repeats for longer than is plausible by chance for this security
    """
    scored = _with_robust_z_scores(
        _compute_bar_features(adjust_for_actions(bars, actions))
    )
    window_columns = {
        "next_move_z": lead("move_z", 1, 0.0).over(ticker_date_window()),
        "last_move_z": lag("move_z", 1, 0.0).over(ticker_date_window()),
        "run_repeats": expr("count(*) OVER (PARTITION BY ticker, run_start) - 1"),
    }
    fault_structs = [
        struct(score.alias("score"), lit(fault).alias("fault"))
        for fault, score in _fault_scores().items()
    ]
    return (
        scored.withColumns(window_columns)
        .filter(isnull("daily_return") | ~is_extreme_return("daily_return"))
        .withColumn("worst", greatest(*fault_structs))
        .filter("worst.score >= 1")
        .select(*BAR_KEY, "close", "daily_return", "worst.fault", "worst.score")
    )


def _fault_scores() -> dict[str, Column]:
    """Return a score expression per fault type, null where the bar does not match its pattern."""
    abs_move_z = F.abs("move_z")

    def is_reversed_by(adjacent_col: str) -> Column:
        return (
            F.abs(col("move_z") + col(adjacent_col)) < _REMAINDER * abs_move_z
        ).eqNullSafe(True)

    is_persistent = ~is_reversed_by("next_move_z") & ~is_reversed_by("last_move_z")
    is_overnight_move = expr("abs(move - gap)") < _REMAINDER * F.abs("move")
    shift_score = least(abs_move_z / SHIFT_LIMIT, F.abs("gap_z") / GAP_LIMIT)
    run_log_prob = col("run_repeats") * ln("repeat_chance")
    return {
        "spike": when(is_reversed_by("next_move_z"), abs_move_z / SPIKE_LIMIT),
        "level_shift": when(is_persistent & is_overnight_move, shift_score),
        "close_outside_range": col("outside") / col("move_spread"),
        "wide_range": col("span_z") / RANGE_LIMIT,
        "odd_volume": F.abs("activity_z") / VOLUME_LIMIT,
        "stuck_price": when(
            expr("trade_date > run_start"),
            run_log_prob / math.log(STALE_PRICE_PROBABILITY),
        ),
    }


def _compute_bar_features(adjusted_bars: DataFrame) -> DataFrame:
    """Compute log-scale features per bar, scaling moves that span missing days to one day."""
    valid_prices = {name: price_or_null(name) for name in ("open", "high", "low")}
    business_day = weekday_on_or_before("trade_date")
    is_unchanged = col("daily_return").eqNullSafe(0)
    lookback_columns = {
        "base": try_divide(lag("adj_close").over(ticker_date_window()), "adj_factor"),
        "days": greatest(
            business_day - lag(business_day).over(ticker_date_window()), lit(1)
        ),
        "first_repeat": is_unchanged & ~lag(is_unchanged).over(ticker_date_window()),
        "run_start": F.max(when(~is_unchanged, col("trade_date"))).over(
            cumulative_window(ticker_date_window())
        ),
    }
    return (
        with_returns(adjusted_bars)
        .withColumns(valid_prices | lookback_columns)
        .selectExpr(
            "*",
            "ln(try_divide(close, base)) / sqrt(days) AS move",
            "ln(try_divide(open, base)) / sqrt(days) AS gap",
            "ln(abs(ln(high / low))) AS span",
            "ln(volume) AS activity",
            "(abs(ln(close / high)) + abs(ln(close / low)) - abs(ln(high / low))) / 2 AS outside",
        )
    )


def _with_robust_z_scores(features: DataFrame) -> DataFrame:
    """Estimate per-ticker baselines and add a robust z-score for each feature."""
    aggregates = {
        f"{n}_quartiles": percentile(n, [0.25, 0.5, 0.75]) for n in _MIN_SPREADS
    } | {
        "bar_count": count("*"),
        "repeat_runs": count_if("first_repeat"),
        "moves": expr("count_if(daily_return <> 0)"),
    }
    required_columns = [
        "close",
        "daily_return",
        "run_start",
        "first_repeat",
        "outside",
        *_MIN_SPREADS,
    ]
    features = materialize(features.select(*BAR_KEY, *required_columns))
    pooled = _pooled_baselines(
        features.groupBy("ticker").agg(*(v.alias(n) for n, v in aggregates.items()))
    )
    ticker_weight = col("bar_count") / (col("bar_count") + PRIOR_WEIGHT_BARS)
    baselines = {
        name: ticker_weight * baseline + (1 - ticker_weight) * lit(pooled[name])
        for name, baseline in _ticker_baselines().items()
    }
    # Volume levels are not comparable across securities, so the median volume is not pooled.
    baselines["activity_centre"] = _ticker_baselines()["activity_centre"]
    z_scores = {
        f"{n}_z": expr(f"({n} - {n}_centre) / {n}_spread") for n in _MIN_SPREADS
    }
    return (
        features.withColumns(
            {name: agg.over(ticker_window()) for name, agg in aggregates.items()}
        )
        .withColumns(baselines)
        .withColumns(
            z_scores | {"repeat_chance": expr("(repeat_runs + 1) / (moves + 10)")}
        )
    )


def _ticker_baselines() -> dict[str, Column]:
    """Return expressions for each feature's median and robust spread, based on its quartiles."""
    baselines = {}
    for name, min_spread in _MIN_SPREADS.items():
        q1, median, q3 = (col(f"{name}_quartiles")[i] for i in range(3))
        baselines[f"{name}_centre"] = median
        baselines[f"{name}_spread"] = greatest((q3 - q1) / _NORMAL_IQR, lit(min_spread))
    return baselines


def _pooled_baselines(ticker_stats: DataFrame) -> dict[str, float | None]:
    """Return the median of each baseline across tickers, weighted by bar count.

    Rounding limits the number of distinct values that the exact median has to track.
    """
    medians = (
        percentile(F.round(baseline, 4), 0.5, col("bar_count")).alias(name)
        for name, baseline in _ticker_baselines().items()
    )
    return ticker_stats.agg(*medians).first().asDict()
