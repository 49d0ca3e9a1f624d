import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from barmart.operators import metrics
from tests.building import bars, collect_column_by_date


@pytest.fixture(scope="module")
def closes() -> pd.Series:
    """A close price series long enough to span several exponential smoothing blocks."""
    return pd.Series(
        100 * np.exp(np.random.default_rng(0).normal(0, 0.02, 1_700).cumsum())
    )


def assert_columns_close(result_df, expected: dict[str, pd.Series]) -> None:
    actual = result_df.toPandas().sort_values("trade_date")
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name], values, rtol=1e-9, atol=1e-12, err_msg=name
        )


def test_indicators_match_pandas_rolling_windows(spark, closes):
    returns = closes.pct_change()
    gains = returns.clip(lower=0).rolling(14, min_periods=1).sum()
    losses = (-returns).clip(lower=0).rolling(14, min_periods=1).sum()
    expected = {
        "daily_return": returns,
        "log_return": np.log1p(returns),
        "sma_20": closes.rolling(20, min_periods=1).mean(),
        "sma_50": closes.rolling(50, min_periods=1).mean(),
        "ann_vol_20": returns.rolling(20, min_periods=2).std() * math.sqrt(252),
        "rsi_14": (100 * gains / (gains + losses)).where(losses > 0),
    }
    assert_columns_close(metrics.with_indicators(bars(spark, A=closes)), expected)


def test_initial_rows_use_partial_windows(spark):
    indicators_df = metrics.with_indicators(bars(spark, A=[100.0, 110.0, 99.0]))
    expected = {
        "daily_return": [math.nan, 0.1, -0.1],
        "sma_20": [100, 105, 103],
        "ann_vol_20": [math.nan, math.nan, math.sqrt(0.02 * 252)],
        "rsi_14": [math.nan, math.nan, 50],
    }
    assert_columns_close(indicators_df, expected)


def test_daily_return_spans_missing_days(spark):
    returns_df = metrics.with_returns(bars(spark, A=[10.0, None, None, 12.0]))
    assert collect_column_by_date(returns_df, "daily_return") == [None, approx(0.2)]


@pytest.mark.parametrize(
    ("growth", "strength"),
    [(2.0, None), (0.5, 0.0), (1.0, None)],
    ids=["up", "down", "flat"],
)
def test_constant_growth_has_zero_volatility_and_null_rsi_without_losses(
    spark, growth, strength
):
    indicators_df = metrics.with_indicators(
        bars(spark, A=[10.1 * growth**n for n in range(30)])
    )
    assert indicators_df.where("bar_no = 30").select(
        "ann_vol_20", "rsi_14"
    ).first() == (0.0, strength)


def test_outlier_outside_window_does_not_affect_indicators(spark, closes):
    def get_latest_indicators(prices):
        indicators_df = metrics.with_indicators(bars(spark, A=prices))
        return (
            indicators_df.where(f"bar_no = {len(prices)}")
            .select(*metrics.INDICATORS)
            .first()
        )

    assert get_latest_indicators([1e-9, 1e18, *closes[:51]]) == get_latest_indicators(
        list(closes[:51])
    )


def test_return_of_exactly_fifty_percent_is_valid(spark):
    valid_df = metrics.compute_valid_returns(bars(spark, A=[8.0, 12.0, 6.0, 9.01, 4.5]))
    assert collect_column_by_date(valid_df, "daily_return") == [0.5, -0.5]


def test_exponential_indicators_match_recursive_formula(spark, closes):
    variance = (closes.pct_change() ** 2).ewm(alpha=0.06, adjust=False).mean()
    expected = {
        "ema_20": closes.ewm(span=20, adjust=False).mean(),
        "ema_50": closes.ewm(span=50, adjust=False).mean(),
        "ewma_vol": np.sqrt(252 * variance),
    }
    assert_columns_close(
        metrics.compute_exponential_indicators(bars(spark, A=closes)), expected
    )


def test_wilder_rsi_matches_recursive_formula(spark, closes):
    def apply_wilder_smoothing(values: pd.Series) -> pd.Series:
        seeded = pd.Series([values[1:15].mean(), *values[15:]])
        return seeded.ewm(alpha=1 / 14, adjust=False).mean()

    returns = closes.pct_change()
    gain = apply_wilder_smoothing(returns.clip(lower=0))
    loss = apply_wilder_smoothing((-returns).clip(lower=0))
    expected = {
        "avg_gain": gain,
        "avg_loss": loss,
        "rsi_14": 100 * gain / (gain + loss),
    }
    assert_columns_close(metrics.compute_wilder_rsi(bars(spark, A=closes)), expected)


def test_wilder_rsi_retains_early_loss_over_long_series(spark):
    rsi_df = metrics.compute_wilder_rsi(bars(spark, A=[11.0, *[10.0] * 1_600]))
    assert set(collect_column_by_date(rsi_df, "rsi_14")) == {0.0}
