"""Calm and turbulent regimes: a two-state hidden Markov model for every security."""

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, when

from barmart.functions.prices import TRADING_DAYS, is_extreme_return
from barmart.operators.bars import BAR_KEY
from barmart.operators.metrics import with_returns
from barmart.operators.packing import to_padded_matrix, map_series, pack_series

log = logging.getLogger(__name__)

# Returns are modelled as Student's t; its heavy tails keep one outlier from switching the regime.
_DEGREES_OF_FREEDOM = 6

# Prior pseudo-counts for staying in and leaving a regime; they imply about a two-month duration.
_PRIOR_STAYS = 80.0
_PRIOR_SWITCHES = 2.0

_EM_ITERATIONS = 15
# A fit has not converged if its last step improves the log likelihood by more than this.
_CONVERGENCE_TOLERANCE = 0.5
_MIN_SCALE = 0.02
_SECOND_REGIME_PARAM_COUNT = 3


def label_regimes(bars: DataFrame) -> DataFrame:
    """Label every bar 'calm' or 'turbulent' using its ticker's full history.

    `turbulent_probability` is the posterior probability of the turbulent regime, and `regime_vol`
    is the ticker's annualised volatility in the assigned regime. For a bar with a missing or
    extreme return, the label is inferred from neighbouring bars. A ticker with no evidence of two
    regimes is labelled calm throughout.
    """
    valid_return = when(~is_extreme_return("daily_return"), col("daily_return"))
    series = pack_series(with_returns(bars).withColumn("daily_return", valid_return))
    schema = """ticker string, day array<int>, daily_return array<double>,
        turbulent_probability array<double>, calm_vol double, turbulent_vol double"""
    return (
        map_series(series, _label_batch, schema)
        .selectExpr(
            "ticker",
            "calm_vol",
            "turbulent_vol",
            "inline(arrays_zip(day, daily_return, turbulent_probability))",
        )
        .withColumn("trade_date", date_from_unix_date("day"))
        .selectExpr(
            *BAR_KEY,
            "nanvl(daily_return, NULL) AS daily_return",
            "IF(turbulent_probability > 0.5, 'turbulent', 'calm') AS regime",
            "turbulent_probability",
            "IF(turbulent_probability > 0.5, turbulent_vol, calm_vol) AS regime_vol",
        )
    )


def _label_batch(batch: pd.DataFrame) -> pd.DataFrame:
    returns, is_present = to_padded_matrix(batch["daily_return"])
    is_observed = is_present & ~np.isnan(returns)
    squared_returns = np.nan_to_num(returns) ** 2
    mean_square = squared_returns.sum(axis=0) / np.maximum(is_observed.sum(axis=0), 1)
    # Treat zero returns as uninformative: they mostly reflect a stale feed or a coarse tick size.
    turbulent_prob = _fit_turbulence_probabilities(
        squared_returns / np.where(mean_square > 0, mean_square, 1),
        squared_returns > 0,
        is_present,
    )

    def weighted_volatility(weights: np.ndarray) -> np.ndarray:
        with np.errstate(invalid="ignore"):
            return np.sqrt(
                TRADING_DAYS
                * (weights * squared_returns).sum(0)
                / (weights * is_observed).sum(0)
            )

    return batch.assign(
        turbulent_probability=[
            probs[mask] for probs, mask in zip(turbulent_prob.T, is_present.T)
        ],
        calm_vol=weighted_volatility(1 - turbulent_prob),
        turbulent_vol=weighted_volatility(turbulent_prob),
    )


def _fit_turbulence_probabilities(
    squared_returns: np.ndarray, is_informative: np.ndarray, is_present: np.ndarray
) -> np.ndarray:
    """Fit the model by expectation maximisation; working arrays have axes (step, regime, series)."""
    squared_returns = squared_returns[:, None]
    is_informative = is_informative[:, None]
    single_regime_scale = np.ones((1, squared_returns.shape[-1]))
    scales = np.array([[0.4], [1.6]]) * single_regime_scale
    stay_prob = np.full_like(scales, _PRIOR_STAYS / (_PRIOR_STAYS + _PRIOR_SWITCHES))
    loglik = -np.inf
    for _ in range(_EM_ITERATIONS):
        previous_loglik = loglik
        density = _emission_density(squared_returns, is_informative, scales)
        posterior, stay_posterior, loglik = _forward_backward(density, stay_prob)
        has_next_step = is_present[1:, None]
        transition_counts = (
            (posterior[:-1] * has_next_step).sum(axis=0)
            + _PRIOR_STAYS
            + _PRIOR_SWITCHES
        )
        stay_prob = (
            (stay_posterior * has_next_step).sum(axis=0) + _PRIOR_STAYS
        ) / transition_counts
        scales = _update_scales(squared_returns, posterior * is_informative, scales)
        single_regime_scale = _update_scales(
            squared_returns, is_informative, single_regime_scale
        )
    if unconverged_count := np.count_nonzero(
        loglik - previous_loglik > _CONVERGENCE_TOLERANCE
    ):
        log.warning(
            "%d of %d regime fits have not settled", unconverged_count, len(loglik)
        )

    # Choose between one and two regimes using the Akaike information criterion (AIC).
    loglik_gain = loglik - np.log(
        _emission_density(squared_returns, is_informative, single_regime_scale)
    ).sum(axis=(0, 1))
    turbulent_prob = np.where(scales[1] >= scales[0], posterior[:, 1], posterior[:, 0])
    return np.where(
        loglik_gain > _SECOND_REGIME_PARAM_COUNT, turbulent_prob.clip(0, 1), 0.0
    )


def _emission_density(
    squared_returns: np.ndarray, is_informative: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    kernel = (1 + squared_returns / (_DEGREES_OF_FREEDOM * scales)) ** (
        -(_DEGREES_OF_FREEDOM + 1) / 2
    )
    return np.where(is_informative, kernel / np.sqrt(scales), 1.0)


def _update_scales(
    squared_returns: np.ndarray, weights: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    weighted_squares = (
        weights
        * squared_returns
        * (_DEGREES_OF_FREEDOM + 1)
        / (_DEGREES_OF_FREEDOM + squared_returns / scales)
    )
    return np.maximum(
        (weighted_squares.sum(axis=0) + scales) / (weights.sum(axis=0) + 1), _MIN_SCALE
    )


def _forward_backward(
    density: np.ndarray, stay_prob: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-step regime and self-transition posteriors, and the log likelihood."""
    switch_prob = 1 - stay_prob
    filtered = np.empty_like(density)
    evidence = np.empty_like(density[:, 0])
    predicted = switch_prob[::-1] / switch_prob.sum(axis=0)
    for step, emission in enumerate(density):
        joint = predicted * emission
        evidence[step] = joint[0] + joint[1]
        filtered[step] = joint / evidence[step]
        predicted = filtered[step] * stay_prob + (filtered[step] * switch_prob)[::-1]

    weighted_density = density / evidence[:, None]
    backward = np.ones_like(density)
    for step in range(len(density) - 1, 0, -1):
        weighted_density[step] *= backward[step]
        backward[step - 1] = (
            stay_prob * weighted_density[step]
            + switch_prob * weighted_density[step, ::-1]
        )
    return (
        filtered * backward,
        filtered[:-1] * stay_prob * weighted_density[1:],
        np.log(evidence).sum(axis=0),
    )
