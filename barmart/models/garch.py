"""A GARCH(1, 1) volatility model for every security, fitted by maximum likelihood."""

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barmart.functions.prices import TRADING_DAYS
from barmart.operators.packing import to_padded_matrix, map_series, pack_series

log = logging.getLogger(__name__)

# Candidate (alpha, beta) pairs; optimisation starts from the one with the highest likelihood.
_INITIAL_PARAMS = [(0.0, 0.0)] + [
    (alpha, beta)
    for alpha in (0.02, 0.05, 0.1)
    for beta in (0.7, 0.8, 0.88, 0.93)
    if alpha + beta < 1
]
_SCORING_STEPS = 25
# A fit has not converged if its last step improves the log likelihood by more than this.
_CONVERGENCE_TOLERANCE = 0.1
_MIN_OMEGA = 1e-6
_MAX_PERSISTENCE = 0.9995


def fit_garch(returns: DataFrame, min_returns: int = 250) -> DataFrame:
    """Return each ticker's fitted parameters, log likelihood and next-day annualised volatility.

    The variance is initialised to the mean squared return and then follows
    omega + alpha * previous return ** 2 + beta * previous variance.
    Alpha and beta are returned as `shock_weight` and `memory_weight`.
    """
    series = pack_series(returns, min_rows=min_returns).where(
        "exists(daily_return, r -> r <> 0)"
    )
    schema = """ticker string, return_count bigint, omega double, shock_weight double,
        memory_weight double, log_likelihood double, next_vol double"""
    return map_series(series.drop("day"), _fit_batch, schema)


def _fit_batch(batch: pd.DataFrame) -> pd.DataFrame:
    """Fit a batch by vectorised, damped Fisher scoring on returns scaled to a mean square of 1."""
    returns, is_present = to_padded_matrix(batch["daily_return"])
    lengths = is_present.sum(axis=0)
    mean_square = (returns**2).sum(axis=0) / lengths
    squared_returns = returns**2 / mean_square

    parameters = np.zeros((3, len(batch)))
    variances = np.zeros((len(squared_returns) + 1, len(batch)))
    loglik = np.full(len(batch), -np.inf)

    def accept_if_improved(trial_params: np.ndarray) -> np.ndarray:
        omega, alpha, beta = trial_params
        trial_variances = _linear_recurrence(
            omega + alpha * squared_returns, beta, start=1.0
        )
        trial_loglik = (
            -(
                (np.log(trial_variances[:-1]) + squared_returns / trial_variances[:-1])
                * is_present
            ).sum(axis=0)
            / 2
        )
        improved = trial_loglik > loglik
        for best, trial in (
            (parameters, trial_params),
            (variances, trial_variances),
            (loglik, trial_loglik),
        ):
            np.copyto(best, trial, where=improved)
        return improved

    for alpha, beta in _INITIAL_PARAMS:
        accept_if_improved(np.array([[1 - alpha - beta], [alpha], [beta]]))
    damping = np.full(len(batch), 1e-3)
    for _ in range(_SCORING_STEPS):
        previous_loglik = loglik.copy()
        step = _fisher_scoring_step(
            squared_returns, is_present, variances[:-1], parameters[2], damping
        )
        damping *= np.where(
            accept_if_improved(_constrain_params(parameters + step)), 0.4, 5.0
        )
    if unconverged := batch["ticker"][
        loglik - previous_loglik > _CONVERGENCE_TOLERANCE
    ].to_list():
        log.warning("the volatility fit has not settled for %s", ", ".join(unconverged))

    return batch[["ticker"]].assign(
        return_count=lengths,
        omega=parameters[0] * mean_square,
        shock_weight=parameters[1],
        memory_weight=parameters[2],
        log_likelihood=loglik - lengths * np.log(mean_square) / 2,
        next_vol=np.sqrt(
            TRADING_DAYS * mean_square * variances[lengths, np.arange(len(batch))]
        ),
    )


def _linear_recurrence(
    inputs: np.ndarray, decay: np.ndarray, start: float
) -> np.ndarray:
    """Compute the sequence y[0] = start, y[t + 1] = inputs[t] + decay * y[t]."""
    sequence = np.full((len(inputs) + 1, *inputs.shape[1:]), start)
    for step, value in enumerate(inputs):
        sequence[step + 1] = value + decay * sequence[step]
    return sequence


def _fisher_scoring_step(
    squared_returns: np.ndarray,
    is_present: np.ndarray,
    variances: np.ndarray,
    beta: np.ndarray,
    damping: np.ndarray,
) -> np.ndarray:
    inputs = np.stack(
        [np.ones_like(squared_returns), squared_returns, variances], axis=1
    )
    gradients = (
        _linear_recurrence(inputs, beta, start=0.0)[:-1]
        * (is_present / variances)[:, None]
    )
    score = np.einsum("tps,ts->sp", gradients, squared_returns / variances - 1)
    information = np.einsum("tps,tqs->spq", gradients, gradients)
    information += (information + 1) * np.eye(3) * (damping[:, None, None] + 1e-10)
    return np.linalg.solve(information, score[..., None])[..., 0].T


def _constrain_params(parameters: np.ndarray) -> np.ndarray:
    weights = np.maximum(parameters[1:], 0)
    weights *= _MAX_PERSISTENCE / np.maximum(weights.sum(axis=0), _MAX_PERSISTENCE)
    return np.vstack([np.maximum(parameters[0], _MIN_OMEGA), weights])
