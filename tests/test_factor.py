import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit
from pytest import approx

from barmart.operators import factor
from tests.building import day, make_returns_df, collect_sorted_rows

BETAS = np.linspace(0.3, 2, 6)


@pytest.fixture(scope="module")
def panel() -> pd.DataFrame:
    """Daily returns of six securities driven by one market factor, with a few missing values."""
    rng = np.random.default_rng(0)
    returns = rng.normal(0, 0.01, (120, 1)) * BETAS + rng.normal(0, 0.005, (120, 6))
    return pd.DataFrame(returns, columns=list("ABCDEF")).mask(
        rng.random(returns.shape) < 0.03
    )


def test_factor_mart_matches_regression_over_complete_days(spark, panel):
    complete_days = panel.dropna()
    expected = []
    for ticker in complete_days:
        beta, alpha = np.polyfit(complete_days.mean(axis=1), complete_days[ticker], 1)
        expected.append(
            (ticker, round(beta, 3), round(alpha, 5), round(252 * alpha, 4))
        )
    exposures = collect_sorted_rows(
        factor.compute_complete_day_exposure(make_returns_df(spark, panel))
    )
    assert exposures == expected
    assert np.mean([beta for _, beta, _, _ in exposures]) == approx(1, abs=1e-3)


@pytest.mark.parametrize(
    "series",
    [
        {"A": [0.1, None], "B": [None, 0.2]},
        {"A": [0.1, 0.3], "B": [None, 0.2]},
        {"A": [0.25, -0.25, 0.0], "B": [-0.25, 0.25, 0.0]},
    ],
    ids=["no complete day", "one complete day", "constant market"],
)
def test_undefined_exposure_returns_nulls(spark, series):
    exposures_df = factor.compute_complete_day_exposure(make_returns_df(spark, series))
    assert collect_sorted_rows(exposures_df) == [
        ("A", None, None, None),
        ("B", None, None, None),
    ]


def test_market_series_counts_missing_tickers_and_compounds_returns(spark):
    market_df = factor.build_market_series(
        make_returns_df(spark, {"A": [0.1, -0.5], "B": [0.3, None]})
    )
    assert collect_sorted_rows(market_df) == [
        (day(0), 2, 0, approx(0.2), approx(0.02**0.5), approx(120)),
        (day(1), 1, 1, -0.5, None, approx(60)),
    ]


def test_available_day_exposure_requires_twenty_observations_and_allows_constant_returns(
    spark, panel
):
    series = {"A": panel["A"], "FLAT": [0.01] * 20, "SHORT": [0.01, 0.02] * 9 + [0.03]}
    exposures_df = factor.compute_available_day_exposure(
        make_returns_df(spark, series)
    ).where("ticker <> 'A'")
    assert collect_sorted_rows(exposures_df) == [
        ("FLAT", 20, 0.0, approx(0.01), None, 0.0),
        ("SHORT", 19, None, None, None, None),
    ]


def test_constant_returns_have_zero_rolling_beta_and_null_correlation(spark, panel):
    rolling_df = factor.compute_rolling_exposure(
        make_returns_df(spark, {"A": panel["A"], "FLAT": [0.013] * 60})
    )
    assert collect_sorted_rows(rolling_df.where("ticker = 'FLAT'")) == [
        ("FLAT", day(59), approx(0), None)
    ]


def test_two_factor_exposure_matches_least_squares(spark, panel):
    returns_df = make_returns_df(spark, panel).withColumn(
        "sector", expr("IF(ticker < 'D', 'X', 'Y')")
    )
    market = panel.mean(axis=1)
    excess = panel[["B", "C"]].mean(axis=1) - market
    observations = pd.DataFrame(
        {"one": 1, "market": market, "excess": excess, "own": panel["A"]}
    ).dropna()
    coefficients = np.linalg.lstsq(
        observations.drop(columns="own"), observations["own"]
    )[0]
    actual = (
        factor.compute_two_factor_exposure(returns_df).where("ticker = 'A'").first()
    )
    assert actual == ("A", "X", len(observations), *map(approx, coefficients))


def test_collinear_factors_return_null_betas(spark, panel):
    collinear_df = make_returns_df(
        spark, {"A": panel["A"], "B": panel["A"]}
    ).withColumn("sector", lit("X"))
    estimates = collect_sorted_rows(
        factor.compute_two_factor_exposure(collinear_df), "market_beta", "sector_beta"
    )
    assert estimates == [(None, None)] * 2


def test_residual_outliers_flag_idiosyncratic_but_not_market_wide_shocks(spark, panel):
    shocked_panel = panel.copy()
    shocked_panel.loc[10] = -0.1 * BETAS
    shocked_panel.loc[20, "B"] = 0.06
    market, expected = shocked_panel.mean(axis=1), []
    for ticker in shocked_panel:
        returns = shocked_panel[ticker].dropna()
        residual = returns - np.polyval(
            np.polyfit(market[returns.index], returns, 1), market[returns.index]
        )
        z_scores = residual / np.sqrt((residual**2).sum() / (len(returns) - 2))
        expected += [
            (ticker, day(offset), approx(z))
            for offset, z in z_scores.items()
            if abs(z) > 4
        ]
    outliers_df = factor.find_residual_outliers(make_returns_df(spark, shocked_panel))
    assert (
        collect_sorted_rows(outliers_df, "ticker", "trade_date", "z_score") == expected
    )
    assert expected[0][:2] == ("B", day(20))
    assert day(10) not in {trade_date for _, trade_date, _ in expected}
