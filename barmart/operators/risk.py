"""Minimum-variance portfolio weights and daily value-at-risk (VaR) backtests."""

from functools import partial

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_samp,
    year,
)

from barmart.functions.prices import TRADING_DAYS
from barmart.operators.factor import (
    MIN_RETURNS,
    fit_market_model,
    compute_market_returns,
    with_market_return,
)
from barmart.operators.packing import map_series, pack_series
from barmart.sources.scratch import materialize

# Exclude securities with residual variance this low, as they would appear free of specific risk.
_MIN_RESIDUAL_VAR = 1e-12


def compute_min_variance_weights(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute long-only, fully invested minimum-variance weights under the single-factor model.

    Weights are proportional to max(1 - tilt * beta, 0) / residual_var for a scalar `tilt`
    (Clarke, de Silva and Thorley, 2011), so no covariance matrix is needed. Each iteration updates
    the tilt from an aggregate over the current holdings, until no more securities drop out.
    """
    returns = materialize(returns.select("ticker", "trade_date", "daily_return"))
    market_returns = materialize(compute_market_returns(returns))
    market_var = market_returns.select(var_samp("market")).first()[0] or 0.0
    residual_var = expr(
        "try_divide(return_spread - beta * joint_spread, return_count - 2)"
    )
    securities = materialize(
        fit_market_model(with_market_return(returns, market_returns))
        .where(
            (col("return_count") >= min_returns) & (residual_var > _MIN_RESIDUAL_VAR)
        )
        .select("ticker", "beta", residual_var.alias("residual_var"))
    )
    weighted_sums = [
        expr(f"coalesce(sum(pow(beta, {power}) / residual_var), 0)")
        for power in range(3)
    ]
    tilt, prev_n_holdings = 0.0, np.inf
    while True:
        weight_factor = 1 - tilt * col("beta")
        holdings = securities.where(weight_factor > 0)
        n_holdings, inv_var_sum, beta_sum, beta_sq_sum = holdings.agg(
            count("*"), *weighted_sums
        ).first()
        if n_holdings >= prev_n_holdings:
            break
        tilt = market_var * beta_sum / (1 + market_var * beta_sq_sum)
        prev_n_holdings = n_holdings
    # The factor that normalizes the weights to sum to one is also the portfolio variance.
    variance = try_divide(lit(1.0), lit(inv_var_sum - tilt * beta_sum))
    weight = greatest(weight_factor, lit(0.0)) / col("residual_var") * variance
    volatility = sqrt(TRADING_DAYS * variance)
    return securities.withColumns({"weight": weight, "portfolio_vol": volatility})


def backtest_value_at_risk(
    returns: DataFrame, rows: int = 250, rank: int = 3
) -> DataFrame:
    """Count historical VaR breaches per ticker and year.

    A breach is a return below the `rank`-th lowest of the preceding `rows` returns. The default,
    the third lowest of 250, corresponds to a 99% confidence level.
    """
    daily_results = map_series(
        pack_series(returns, min_rows=rows + 1),
        partial(_backtest_batch, rows=rows, rank=rank),
        "ticker string, day int, loss_limit double, excess double, previous_excess double",
    )
    return daily_results.groupBy(
        "ticker", year(date_from_unix_date("day")).alias("trade_year")
    ).agg(
        count("*").alias("tested_days"),
        expr("count_if(excess > 0) AS breaches"),
        expr("count_if(excess > 0 AND previous_excess > 0) AS repeat_breaches"),
        avg("loss_limit").alias("mean_limit"),
        expr("max(excess) FILTER (WHERE excess > 0) AS worst_excess"),
    )


def _backtest_batch(batch: pd.DataFrame, rows: int, rank: int) -> pd.DataFrame:
    def backtest_ticker(
        ticker: str, days: np.ndarray, returns: np.ndarray
    ) -> pd.DataFrame:
        limits = np.partition(sliding_window_view(returns[:-1], rows), rank - 1)[
            :, rank - 1
        ]
        excess = limits - returns[rows:]
        results = {
            "ticker": ticker,
            "day": days[rows:],
            "loss_limit": limits,
            "excess": excess,
        }
        return pd.DataFrame(results | {"previous_excess": np.append(0.0, excess[:-1])})

    return pd.concat(
        map(backtest_ticker, batch["ticker"], batch["day"], batch["daily_return"])
    )
