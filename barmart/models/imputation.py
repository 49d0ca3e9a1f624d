"""Impute a security's missing returns from other securities' returns on the same day."""

import logging
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    greatest,
    least,
    transform,
)

from barmart.models.components import Factors, leading_factors, standardize_returns
from barmart.operators.factor import MIN_RETURNS
from barmart.operators.packing import map_series, pack_series
from barmart.operators.ranking import with_row_number
from barmart.sources.scratch import materialize

log = logging.getLogger(__name__)

# L2 penalty on the factor loadings, weighted as this fraction of the days in the calendar.
_RIDGE_PENALTY = 0.01


def impute_returns(
    returns: DataFrame,
    holdout_every: int = 50,
    min_returns: int = MIN_RETURNS,
    max_factors: int = 64,
    clip_multiplier: float = 4.0,
) -> DataFrame:
    """Impute missing business-day returns within each ticker's date range.

    Estimates come from regressing the ticker on the statistical factors, with more shrinkage for
    factors closer to the noise level. To measure accuracy, one in every `holdout_every` returns is
    held out from the model and reported as `hidden_return` next to its estimate.

    `max_factors` factors are computed regardless of input size, with a warning if all exceed the
    noise threshold. Model inputs are clipped to `clip_multiplier` times the ticker's mean absolute
    return.
    """
    series = materialize(pack_series(returns, min_rows=min_returns))
    split_series = materialize(
        _clip_returns(_with_holdout(series, holdout_every), clip_multiplier)
    )
    training = split_series.select("ticker", "day", "daily_return")
    ticker_count, total_sum_squares = training.selectExpr(
        "count(*)", "coalesce(sum(size(day) - 1), 0)"
    ).first()
    factors = leading_factors(training, max_factors, tolerance=1e-2)
    shrinkage_weights = _shrinkage_weights(factors, ticker_count, total_sum_squares)
    if len(shrinkage_weights) == max_factors:
        log.warning(
            "all %d factors stand out from noise; more may do better", max_factors
        )
    factors = factors._replace(series=factors.series[:, : len(shrinkage_weights)])
    estimates = map_series(
        split_series,
        partial(_fill_gaps, factors=factors, trust=shrinkage_weights),
        "ticker string, day int, hidden_return double, imputed_return double",
    )
    trade_date = date_from_unix_date("day").alias("trade_date")
    return estimates.select("ticker", trade_date, "hidden_return", "imputed_return")


def _with_holdout(series: DataFrame, holdout_every: int) -> DataFrame:
    """Move every nth return to the `hidden_` arrays, staggering the offset by one per ticker."""
    numbered_tickers = with_row_number(series.select("ticker"), ["ticker"], "ticker_no")
    offset = col("ticker_no") - 1

    def select_split(array_col: str, holdout: bool) -> Column:
        return F.filter(
            array_col,
            lambda _, index: ((offset + index) % holdout_every == 0) == holdout,
        )

    return series.join(numbered_tickers, "ticker").select(
        "ticker",
        select_split("day", holdout=True).alias("hidden_day"),
        select_split("daily_return", holdout=True).alias("hidden_return"),
        select_split("day", holdout=False).alias("day"),
        select_split("daily_return", holdout=False).alias("daily_return"),
    )


def _clip_returns(series: DataFrame, clip_multiplier: float) -> DataFrame:
    """Clip each ticker's returns so that idiosyncratic news and bad ticks do not become factors."""
    mean_abs_return = expr(
        "aggregate(daily_return, 0D, (total, r) -> total + abs(r)) / size(day)"
    )
    limit = col("limit")
    clipped = transform(
        "daily_return", lambda value: greatest(-limit, least(limit, value))
    )
    series_with_limit = series.withColumn("limit", clip_multiplier * mean_abs_return)
    return series_with_limit.withColumn("daily_return", clipped).drop("limit")


def _shrinkage_weights(
    factors: Factors, ticker_count: int, total_sum_squares: float
) -> np.ndarray:
    """Return the shrinkage weight (fraction retained) of each factor above the noise threshold.

    Uses the optimal shrinkage of Gavish and Donoho (2017).
    """
    day_count, rank = len(factors.calendar), 0
    while True:
        residual_sum_squares = max(
            total_sum_squares - factors.strengths[:rank].sum(), 0
        )
        noise_variance = residual_sum_squares / max(
            (ticker_count - rank) * (day_count - rank), 1
        )
        noise_threshold = noise_variance * (ticker_count**0.5 + day_count**0.5) ** 2
        if (
            rank == min(len(factors.strengths), ticker_count)
            or factors.strengths[rank] <= noise_threshold
        ):
            break
        rank += 1
    eigenvalues = factors.strengths[:rank]
    excess = eigenvalues - noise_variance * (ticker_count + day_count)
    return (
        np.sqrt(
            np.maximum(excess**2 - 4 * noise_variance**2 * ticker_count * day_count, 0)
        )
        / eigenvalues
    )


def _fill_gaps(
    batch: pd.DataFrame, factors: Factors, trust: np.ndarray
) -> pd.DataFrame:
    imputed_rows = []
    for row, values in zip(
        batch.itertuples(), standardize_returns(batch, factors.calendar)
    ):
        is_observed = ~np.isnan(values)
        design = factors.series[is_observed]
        normal_matrix = design.T @ design + _RIDGE_PENALTY * np.eye(len(trust))
        loadings = trust * np.linalg.solve(
            normal_matrix, design.T @ values[is_observed]
        )

        ticker_days = np.concatenate([row.day, row.hidden_day])
        missing_days = np.setdiff1d(
            np.arange(ticker_days.min(), ticker_days.max() + 1), row.day
        )
        missing_days = missing_days[np.is_busday(missing_days.astype("datetime64[D]"))]
        # Days with no returns for any ticker have no factor values, so use the ticker's mean.
        z_scores = np.zeros(len(missing_days))
        _, missing_idx, calendar_idx = np.intersect1d(
            missing_days, factors.calendar, return_indices=True
        )
        z_scores[missing_idx] = factors.series[calendar_idx] @ loadings
        estimates = row.daily_return.mean() + row.daily_return.std(ddof=1) * z_scores
        holdout_by_day = dict(zip(row.hidden_day, row.hidden_return))
        imputed_rows += [
            (row.ticker, day, holdout_by_day.get(day), value)
            for day, value in zip(missing_days, estimates)
        ]
    return pd.DataFrame(
        imputed_rows, columns=["ticker", "day", "hidden_return", "imputed_return"]
    )
