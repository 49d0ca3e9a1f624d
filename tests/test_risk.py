import numpy as np
import pytest
from pytest import approx

from barmart.operators import risk
from tests.building import make_returns_df, collect_sorted_rows


@pytest.mark.parametrize("lowest_beta", [0.2, -1.0])
def test_min_variance_weights_satisfy_optimality_conditions(spark, lowest_beta):
    rng = np.random.default_rng(0)
    returns = rng.normal(0, 0.01, (90, 1)) * np.linspace(lowest_beta, 3, 40)
    returns += rng.normal(0, 1, returns.shape) * np.linspace(0.002, 0.02, 40)
    returns_df = make_returns_df(
        spark, {f"T{n:02d}": series for n, series in enumerate(returns.T)}
    )
    result_pdf = (
        risk.compute_min_variance_weights(returns_df).orderBy("ticker").toPandas()
    )

    market_returns = returns.mean(axis=1)
    (beta, _), residual_sum_squares, *_ = np.polyfit(
        market_returns, returns, 1, full=True
    )
    covariance = market_returns.var(ddof=1) * np.outer(beta, beta) + np.diag(
        residual_sum_squares / 88
    )
    weights = result_pdf.weight.to_numpy()
    is_held = result_pdf.weight > 0
    variance = weights @ covariance @ weights
    marginal_variance = covariance @ weights
    assert weights.sum() == approx(1) and (weights[~is_held] == 0).all()
    assert is_held.all() == (lowest_beta < 0)
    assert marginal_variance[is_held] == approx(variance, rel=1e-6)
    assert (marginal_variance[~is_held] > variance).all()
    assert result_pdf.portfolio_vol.to_numpy() == approx(np.sqrt(252 * variance))


def test_var_backtest_uses_strict_threshold_and_counts_consecutive_breaches_across_years(
    spark,
):
    returns = [None] * 361 + [-0.02, 0.01, -0.02, -0.02, -0.03, -0.07, 0.0]
    actual = collect_sorted_rows(
        risk.backtest_value_at_risk(
            make_returns_df(spark, {"A": returns}), rows=3, rank=2
        )
    )
    assert actual == [
        ("A", 2024, 2, 1, 0, approx(-0.02), approx(0.01)),
        ("A", 2025, 2, 1, 1, approx(-0.025), approx(0.05)),
    ]
