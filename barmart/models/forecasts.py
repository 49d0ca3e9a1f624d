"""Forecasts from a single model pooled across securities, trained on bars before a cutoff date.

To avoid look-ahead bias, features use only the current and earlier bars, and a training row's
label must also be known before the cutoff.
"""

import datetime as dt
import logging
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lead,
    lit,
    nanvl,
    row_number,
    sqrt,
    tanh,
)

from barmart.functions.prices import ANNUALIZATION_FACTOR, change
from barmart.functions.windows import ticker_date_window, cumulative_window
from barmart.operators.bars import BAR_KEY
from barmart.operators.metrics import (
    VOLATILITY_WINDOW,
    moving_volatility,
    with_indicators,
)
from barmart.operators.rolling import moving_mean, with_moving_sums
from barmart.sources.scratch import materialize

log = logging.getLogger(__name__)

# Lookback windows, in number of returns, for the mean absolute return features.
_HORIZONS = (5, 20, 60)

# Scales at which features saturate: the daily return, the daily return in standard deviations,
# and the relative difference between two prices.
_RETURN_SCALE = 0.04
_SCORE_SCALE = 3.0
_GAP_SCALE = 0.2
_MIN_VOLATILITY = 0.02

# Floating-point sums over partitions vary between runs; rounding keeps the weights reproducible.
_WEIGHT_DECIMALS = 6


def forecast_volatility(returns: DataFrame, cutoff: dt.date) -> DataFrame:
    """Forecast the volatility of the next 20 returns for dates on or after `cutoff`.

    The result holds the trailing, actual and predicted volatility. The prediction is a linear
    regression on short-term, medium-term and full-history volatility, as in Corsi's heterogeneous
    autoregression (HAR). It falls back to trailing volatility if no model can be fitted.
    """
    window_size = VOLATILITY_WINDOW
    daily_return = col("daily_return")
    terms = returns.withColumns(
        {
            "move": daily_return,
            "square": daily_return * daily_return,
            "size": F.abs(daily_return),
        }
    )
    features = {
        "trailing_vol": moving_volatility(lit(window_size)),
        "lifelong_size": ANNUALIZATION_FACTOR
        * avg("size").over(cumulative_window(ticker_date_window())),
        "lifelong_vol": ANNUALIZATION_FACTOR
        * sqrt(avg("square").over(cumulative_window(ticker_date_window()))),
    } | {f"size_{n}": ANNUALIZATION_FACTOR * moving_mean("size", n) for n in _HORIZONS}
    label_columns = {
        "actual_vol": lead("trailing_vol", window_size).over(ticker_date_window()),
        "known_on": lead("trade_date", window_size).over(ticker_date_window()),
    }
    examples = materialize(
        with_moving_sums(
            terms, {"move": [window_size], "square": [window_size], "size": _HORIZONS}
        )
        .withColumn("bar_no", row_number().over(ticker_date_window()))
        .withColumns(features)
        .filter(col("bar_no") >= window_size)
        .withColumns(label_columns)
        .select(*BAR_KEY, *features, *label_columns)
    )
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    score = _fit_linear_score(estimator, examples, list(features), "actual_vol", cutoff)
    predicted = col("trailing_vol") if score is None else greatest(score, lit(0.0))
    return examples.filter(col("trade_date") >= cutoff).select(
        *BAR_KEY, "trailing_vol", "actual_vol", predicted.alias("predicted_vol")
    )


def forecast_direction(bars: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return the probability of a higher next close and the actual outcome, from `cutoff` on.

    The model is a logistic regression on the daily metrics. Features are tanh-scaled so that
    splits and bad ticks cannot dominate the fit. The probability is 0.5 if no model can be fitted.
    """
    daily_volatility = (
        greatest("ann_vol_20", lit(_MIN_VOLATILITY)) / ANNUALIZATION_FACTOR
    )
    features = {
        "move": _tanh_scale(col("daily_return"), _RETURN_SCALE),
        "scaled_move": _tanh_scale(
            col("daily_return") / daily_volatility, _SCORE_SCALE
        ),
        "stretch": _tanh_scale(change("close", "sma_20"), _GAP_SCALE),
        "trend": _tanh_scale(change("sma_20", "sma_50"), _GAP_SCALE),
    }
    label_columns = {
        "went_up": lead("close").over(ticker_date_window()) > col("close"),
        "known_on": lead("trade_date").over(ticker_date_window()),
    }
    examples = materialize(
        with_indicators(bars)
        .withColumns(features | label_columns)
        .filter("daily_return IS NOT NULL")
        .select(*BAR_KEY, *features, *label_columns)
    )
    estimator = LogisticRegression(regParam=1e-3, maxIter=25)
    score = _fit_linear_score(estimator, examples, list(features), "went_up", cutoff)
    probability = lit(0.5) if score is None else 1 / (1 + exp(-score))
    return examples.filter(col("trade_date") >= cutoff).select(
        *BAR_KEY, "went_up", probability.alias("up_probability")
    )


def _tanh_scale(value: Column, scale: float) -> Column:
    return nanvl(tanh(value / scale), lit(0.0))


def _fit_linear_score(
    estimator: Estimator,
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    cutoff: dt.date,
) -> Column | None:
    """Fit a model and return its linear score as a column expression.

    Return None if the training set is empty or its labels are constant. Smaller training sets
    get stronger regularisation.
    """
    before_cutoff = examples.filter(col("known_on") < cutoff)
    training = before_cutoff.select(*features, col(label).cast("double").alias("label"))
    row_count, min_label, max_label = training.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        log.warning(
            "no model of %s: %d rows before %s show no variation",
            label,
            row_count,
            cutoff,
        )
        return None
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    param_map = {estimator.regParam: estimator.getRegParam() + 1 / row_count}
    model = estimator.fit(assembler.transform(training), param_map)
    intercept, *weights = np.round(
        [model.intercept, *model.coefficients], _WEIGHT_DECIMALS
    ).tolist()
    return intercept + sum(
        weight * col(name) for weight, name in zip(weights, features)
    )
