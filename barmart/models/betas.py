"""Estimate outlier-robust betas and nonparametric bootstrap standard errors for betas."""

import logging
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barmart.operators.bars import BAR_KEY
from barmart.operators.factor import MIN_RETURNS, with_market_return
from barmart.operators.packing import map_series, pack_series
from barmart.operators.ranking import exact_median, with_group_position

log = logging.getLogger(__name__)

# Residuals beyond this threshold are penalized linearly instead of quadratically.
HUBER_THRESHOLD = 0.02

# Caps returns where the ratio of two closing prices overflows.
_RETURN_OVERFLOW_LIMIT = 1e100

_MAX_STEPS = 500
_CONVERGENCE_TOLERANCE = 1e-12
_BOOTSTRAP_VARIANCE_FLOOR = 1e-12


def robust_betas(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Estimate each ticker's beta by Huber regression of its returns on the daily median return."""
    daily_returns = returns.select(*BAR_KEY, "daily_return")
    ranked = with_group_position(daily_returns, ["trade_date"], ["daily_return"])
    market = ranked.groupBy("trade_date").agg(
        exact_median("daily_return").alias("market")
    )
    series = _build_regression_inputs(with_market_return(ranked, market), min_returns)
    return map_series(
        series, _fit_huber_slopes, "ticker string, return_count bigint, beta double"
    )


def bootstrap_betas(
    returns: DataFrame,
    draws: int = 1_000,
    seed: int = 0,
    min_returns: int = MIN_RETURNS,
) -> DataFrame:
    """Estimate each ticker's OLS beta and bootstrap its standard error by resampling days."""
    return map_series(
        _build_regression_inputs(with_market_return(returns), min_returns),
        partial(_bootstrap, draws=draws, seed=seed),
        "ticker string, return_count bigint, beta double, beta_error double",
    )


def _build_regression_inputs(
    returns_with_market: DataFrame, min_returns: int
) -> DataFrame:
    series = pack_series(
        returns_with_market, ["daily_return", "market"], min_rows=min_returns
    )
    return series.where("array_min(market) < array_max(market)").selectExpr(
        "ticker", "bigint(size(day)) AS return_count", "daily_return", "market"
    )


def _fit_huber_slopes(batch: pd.DataFrame) -> pd.DataFrame:
    slopes = [
        _fit_huber_slope(x, y) for x, y in zip(batch["market"], batch["daily_return"])
    ]
    return batch[["ticker", "return_count"]].assign(beta=slopes)


def _fit_huber_slope(market_returns: np.ndarray, ticker_returns: np.ndarray) -> float:
    """Fit the slope by taking the better of a Newton step and an IRLS step until convergence.

    The Newton step is exact once the outliers are identified; the iteratively reweighted least
    squares (IRLS) step never increases the loss.
    """
    x, y = np.minimum([market_returns, ticker_returns], _RETURN_OVERFLOW_LIMIT)
    design = np.column_stack([np.ones_like(x), (x - x.mean()) / x.std()])
    coefs = np.array([np.median(y), 0.0])
    for _ in range(_MAX_STEPS):
        residual = y - design @ coefs
        weight = HUBER_THRESHOLD / np.maximum(np.abs(residual), HUBER_THRESHOLD)
        neg_grad = design.T @ (weight * residual)
        steps = [
            np.linalg.lstsq((design.T * w) @ design, neg_grad)[0]
            for w in (weight == 1, weight)
        ]
        if np.abs(steps).max() < _CONVERGENCE_TOLERANCE:
            break
        coefs += steps[
            np.argmin([_loss_change(residual, design @ step) for step in steps])
        ]
    else:
        log.warning("a robust beta has not settled after %d steps", _MAX_STEPS)
    return coefs[1] / x.std()


def _loss_change(residual: np.ndarray, shift: np.ndarray) -> float:
    """Return the change in Huber loss when the fitted values move by `shift`.

    Computed directly, because subtracting total losses loses precision when one outlier dominates.
    """
    old, new = np.clip([residual, residual - shift], -HUBER_THRESHOLD, HUBER_THRESHOLD)
    return (new - old) @ (residual - (new + old) / 2) - new @ shift


def _bootstrap(batch: pd.DataFrame, draws: int, seed: int) -> pd.DataFrame:
    """Bootstrap betas. Resamples depend only on the seed and series length, not on batching."""
    estimates = []
    for length, group in batch.groupby("return_count"):
        samples = np.random.default_rng([seed, length]).integers(
            length, size=(draws, length)
        )
        samples += length * np.arange(draws)[:, None]
        weights = (
            np.bincount(samples.ravel(), minlength=samples.size).reshape(samples.shape)
            / length
        )
        for row in group.itertuples():
            x = row.market - row.market.mean()
            y = row.daily_return - row.daily_return.mean()
            mean_x, mean_y, mean_xx, mean_xy = (
                np.array([x, y, x * x, x * y]) @ weights.T
            )
            variance = mean_xx - mean_x**2
            has_variance = variance > _BOOTSTRAP_VARIANCE_FLOOR * mean_xx
            slopes = (mean_xy - mean_x * mean_y)[has_variance] / variance[has_variance]
            estimates.append(
                (row.ticker, length, (x @ y) / (x @ x), slopes.std(ddof=1))
            )
    return pd.DataFrame(
        estimates, columns=["ticker", "return_count", "beta", "beta_error"]
    )
