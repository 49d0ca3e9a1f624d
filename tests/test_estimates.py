"""Validate sketches and fitted models against exact values, direct solutions or held-out data."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when
from pytest import approx

from barmart.models import betas, components, forecasts, imputation, sectors
from barmart.operators.metrics import compute_valid_returns
from barmart.queries import models, read_reference_sql, prices, quality
from barmart.queries.inputs import read_bars, read_master, read_valid_returns
from tests import building
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_all_returns(data_dir: str, table: str = "raw_prices") -> pd.DataFrame:
    returns = run_sql(data_dir, read_reference_sql("bar_returns")).to_pandas()
    return returns[returns["source"] == table].sort_values("trade_date")


def load_valid_returns(data_dir: str, table: str = "raw_prices") -> pd.DataFrame:
    returns = load_all_returns(data_dir, table).query("abs(daily_return) <= 0.5")
    return returns.assign(
        market=returns.groupby("trade_date")["daily_return"].transform("mean")
    )


def pivot_returns(returns: pd.DataFrame) -> pd.DataFrame:
    return returns.pivot(index="trade_date", columns="ticker", values="daily_return")


def load_returns_by_ticker(data_dir: str, min_returns: int) -> dict[str, pd.DataFrame]:
    groups = load_valid_returns(data_dir).groupby("ticker")
    return {ticker: group for ticker, group in groups if len(group) >= min_returns}


def to_pandas_by_ticker(df) -> pd.DataFrame:
    return df.toPandas().set_index("ticker").sort_index()


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    returns = load_all_returns(data_dir)
    groups = returns.groupby(["sector", pd.to_datetime(returns["trade_date"]).dt.year])[
        "daily_return"
    ]
    estimates = prices.approx_return_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for sector, year, count, *quantiles in estimates:
        group = groups.get_group((sector, year))
        assert count == len(group) and quantiles == sorted(quantiles)
        for probability, quantile in zip(
            [0.01, 0.05, 0.5, 0.95, 0.99], quantiles, strict=True
        ):
            assert (group < quantile).sum() <= (probability + 0.002) * count + 1
            assert (group <= quantile).sum() >= (probability - 0.002) * count - 1


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    exact = run_sql(data_dir, read_reference_sql("exact_landing_coverage")).to_pandas()
    assert sorted(quality.approx_landing_coverage(spark, data_dir).collect()) == [
        (
            label,
            n_rows,
            approx(n_tickers, rel=0.05, abs=2),
            approx(n_bars, rel=0.05, abs=2),
        )
        for label, n_rows, n_tickers, n_bars in sorted(exact.itertuples(index=False))
    ]


@pytest.mark.parametrize(
    "basis_cells", [components.BASIS_CELLS, 1], ids=["one pass", "iterated"]
)
def test_dominant_factor_matches_leading_eigenvector(spark, data_dir, basis_cells):
    wide_returns = pivot_returns(load_valid_returns(data_dir))
    panel = wide_returns.loc[
        :, (wide_returns.count() >= 60) & (wide_returns.nunique() > 1)
    ]
    z_scores = ((panel - panel.mean()) / panel.std()).fillna(0)
    eigenvalues, eigenvectors = np.linalg.eigh(z_scores.T @ z_scores)
    returns_df = read_valid_returns(spark, data_dir)
    actual = to_pandas_by_ticker(
        components.dominant_factor(returns_df, basis_cells=basis_cells)
    )
    assert list(actual.index) == list(panel)
    leading_vector = eigenvectors[:, -1]
    assert list(actual["loading"]) == approx(
        leading_vector * np.sign(leading_vector.sum()), abs=1e-9
    )
    assert list(actual["explained_share"].unique()) == [
        approx(eigenvalues[-1] / eigenvalues.sum())
    ]


def test_robust_betas_minimise_huber_loss(spark, data_dir):
    returns = load_all_returns(data_dir)
    returns["market"] = returns.groupby("trade_date")["daily_return"].transform(
        "median"
    )
    expected = {}
    for ticker, group in returns.groupby("ticker"):
        if len(group) >= 60:
            x = group["market"].to_numpy()
            y = group["daily_return"].to_numpy()
            weights = None
            for _ in range(200):
                coeffs = np.polyfit(x, y, 1, w=weights)
                weights = np.maximum(abs(y - np.polyval(coeffs, x)), 0.02) ** -0.5
            expected[ticker] = coeffs[0]
    actual = to_pandas_by_ticker(models.robust_beta(spark, data_dir))
    assert actual["beta"].to_dict() == approx(expected, abs=1e-8)


def test_bootstrap_errors_match_sandwich_estimator_and_are_deterministic(
    spark, data_dir
):
    returns_df = read_valid_returns(spark, data_dir)
    actual = to_pandas_by_ticker(betas.bootstrap_betas(returns_df))
    returns_by_ticker = load_returns_by_ticker(data_dir, 60)
    assert list(actual.index) == list(returns_by_ticker)
    n_matches = 0
    for ticker, group in returns_by_ticker.items():
        x = group["market"] - group["market"].mean()
        y = group["daily_return"]
        coeffs = np.polyfit(x, y, 1)
        sandwich_error = np.linalg.norm(x * (y - np.polyval(coeffs, x))) / (x @ x)
        assert (actual["return_count"][ticker], actual["beta"][ticker]) == (
            len(x),
            approx(coeffs[0]),
        )
        n_matches += actual["beta_error"][ticker] == approx(sandwich_error, rel=0.15)
    assert n_matches >= int(0.95 * len(returns_by_ticker))
    assert_same_rows(
        betas.bootstrap_betas(returns_df.repartition(3)),
        betas.bootstrap_betas(returns_df),
    )


def evaluate_garch(
    returns: np.ndarray, omega: float, alpha: float, beta: float
) -> tuple[float, float]:
    """Return the GARCH(1,1) log-likelihood and the annualised next-day volatility forecast."""
    variance = np.mean(returns**2)
    log_likelihood = 0.0
    for daily_return in returns:
        log_likelihood -= (np.log(variance) + daily_return**2 / variance) / 2
        variance = omega + alpha * daily_return**2 + beta * variance
    return log_likelihood, np.sqrt(252 * variance)


def test_garch_fits_are_self_consistent_and_no_worse_than_grid_search(spark, data_dir):
    returns_by_ticker = {
        ticker: group["daily_return"].to_numpy()
        for ticker, group in load_returns_by_ticker(data_dir, 250).items()
    }
    fits = models.garch_volatility(spark, data_dir).collect()
    assert {fit.ticker for fit in fits} == {
        ticker for ticker, series in returns_by_ticker.items() if series.any()
    }
    for ticker, count, omega, alpha, beta, log_likelihood, next_vol in fits:
        returns = returns_by_ticker[ticker]
        assert (
            count == len(returns)
            and omega > 0
            and min(alpha, beta) >= 0
            and alpha + beta < 1
        )
        assert (log_likelihood, next_vol) == approx(
            evaluate_garch(returns, omega, alpha, beta)
        )
        for a, b in itertools.product([0.02, 0.05, 0.1], [0.7, 0.8, 0.88, 0.93]):
            if a + b < 1:
                grid_log_likelihood, _ = evaluate_garch(
                    returns, (1 - a - b) * np.mean(returns**2), a, b
                )
                assert log_likelihood >= grid_log_likelihood - 1e-6


def test_volatility_forecast_beats_trailing_volatility_baseline(spark, sample_dir):
    predictions = models.volatility_forecast(spark, sample_dir).toPandas().dropna()
    errors = predictions[["predicted_vol", "trailing_vol"]].sub(
        predictions["actual_vol"], axis=0
    )
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean())
    assert len(predictions) > 5_000 and model_rmse <= 0.95 * baseline_rmse


@pytest.mark.parametrize(
    ("query", "fitted_column", "statement"),
    [
        (models.volatility_forecast, "predicted_vol", "realised_volatility"),
        (models.next_day_direction, "up_probability", "realised_direction"),
        (models.security_segments, "segment", "segment_features"),
    ],
)
def test_model_features_and_labels_match_reference_sql(
    spark, data_dir, query, fitted_column, statement
):
    observed_df = query(spark, data_dir).drop(fitted_column)
    assert_same_rows(observed_df, run_sql(data_dir, read_reference_sql(statement)))


def test_direction_forecast_matches_mean_reversion_baseline(spark, sample_dir):
    returns = load_all_returns(sample_dir)
    predictions = (
        models.next_day_direction(spark, sample_dir).toPandas().dropna().merge(returns)
    )
    went_up = predictions["went_up"].astype(bool)

    def compute_auc(score: pd.Series) -> float:
        return (score.rank()[went_up].mean() - (went_up.sum() + 1) / 2) / (
            ~went_up
        ).sum()

    baseline_auc = compute_auc(-predictions["daily_return"])
    assert (
        len(predictions) > 5_000
        and compute_auc(predictions["up_probability"]) >= baseline_auc - 0.015
    )
    assert ((predictions["up_probability"] - went_up) ** 2).mean() <= 1.002 * 0.25


def test_direction_model_fits_small_dataset_and_falls_back_without_training_data(
    spark, caplog
):
    alternating_df = building.bars(
        spark, A=[100.0 + offset % 2 for offset in range(160)]
    )
    forecast = (
        forecasts.forecast_direction(alternating_df, building.day(152))
        .toPandas()
        .dropna()
    )
    assert ((forecast.up_probability - forecast.went_up).abs() < 0.2).all()

    fallback_df = forecasts.forecast_direction(alternating_df, building.day(0))
    assert fallback_df.where("up_probability <> 0.5").isEmpty()
    assert "no model of went_up" in caplog.text


def test_imputation_uses_all_significant_factors(spark):
    rng = np.random.default_rng(0)
    returns = np.tile(rng.normal(0, 0.02, (700, 40)), 4) + rng.normal(
        0, 0.003, (700, 160)
    )
    returns_df = building.make_returns_df(
        spark, {f"T{n:03d}": series for n, series in enumerate(returns.T)}
    )
    imputed = imputation.impute_returns(returns_df).toPandas().dropna()
    assert (
        imputed.imputed_return - imputed.hidden_return
    ).std() < 0.45 * imputed.hidden_return.std()


def test_forecasts_have_no_lookahead_bias(spark, messy_dir):
    cutoff = dt.date(2024, 10, 1)
    as_of_date = dt.date(2024, 10, 15)
    bars_df = read_bars(spark, messy_dir)
    as_of_filter = col("trade_date") <= as_of_date
    for forecast, label_column in [
        (
            lambda df: forecasts.forecast_volatility(compute_valid_returns(df), cutoff),
            "actual_vol",
        ),
        (lambda df: forecasts.forecast_direction(df, cutoff), "went_up"),
    ]:
        expected_df = forecast(bars_df).where(as_of_filter).drop(label_column)
        assert_same_rows(
            forecast(bars_df.where(as_of_filter)).drop(label_column), expected_df
        )


def test_held_out_sectors_are_recovered(spark, large_dir):
    held_out = (
        models.sector_inference(spark, large_dir)
        .toPandas()
        .dropna(subset="master_sector")
    )
    assert len(held_out) >= 50
    assert (held_out["master_sector"] == held_out["predicted_sector"]).mean() >= 0.8


def test_held_out_labels_do_not_leak_into_sector_predictions(spark, messy_dir):
    returns_df = read_valid_returns(spark, messy_dir)
    master_df = read_master(spark, messy_dir)
    eligible_tickers = set(load_returns_by_ticker(messy_dir, 60))
    labelled_tickers = sorted(
        eligible_tickers
        & {row.ticker for row in master_df.dropna(subset="sector").collect()}
    )
    predictions = to_pandas_by_ticker(sectors.infer_sectors(returns_df, master_df))
    assert set(predictions.index) == {
        *labelled_tickers[4::5],
        *eligible_tickers.difference(labelled_tickers),
    }

    relabelled_sector = when(
        col("ticker").isin(labelled_tickers[4::5]), "Other"
    ).otherwise(col("sector"))
    relabelled_predictions = to_pandas_by_ticker(
        sectors.infer_sectors(
            returns_df, master_df.withColumn("sector", relabelled_sector)
        )
    )
    assert relabelled_predictions["predicted_sector"].equals(
        predictions["predicted_sector"].dropna()
    )


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, large_dir):
    segments = to_pandas_by_ticker(models.security_segments(spark, large_dir))
    features = segments.drop(columns="segment")
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            points[labels == n].var(axis=0).sum() * (labels == n).sum()
            for n in set(labels)
        )

    def run_kmeans(seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(50):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in set(labels)]
            )
        return compute_inertia(labels)

    assert set(segments["segment"]) == set(range(5))
    assert compute_inertia(segments["segment"].to_numpy()) <= 1.05 * min(
        map(run_kmeans, range(100))
    )


def test_imputation_beats_daily_mean_baseline(spark, sample_dir):
    imputed = models.missing_return_imputation(spark, sample_dir).toPandas()
    returns = load_valid_returns(sample_dir).merge(imputed, how="left")
    observed_returns = returns["daily_return"].where(returns["hidden_return"].isna())
    daily_mean = (
        observed_returns.groupby(returns["trade_date"]).transform("mean").fillna(0)
    )
    mae = (returns["imputed_return"] - returns["hidden_return"]).abs().mean()
    assert mae <= 0.95 * (daily_mean - returns["hidden_return"]).abs().mean()


def test_imputation_fills_every_gap_without_leaking_held_out_returns(spark, messy_dir):
    expected = {}
    for ticker_index, (ticker, group) in enumerate(
        load_returns_by_ticker(messy_dir, 60).items()
    ):
        ticker_returns = group.set_index("trade_date")["daily_return"]
        observed_returns = ticker_returns[
            (ticker_index + np.arange(len(group))) % 50 != 0
        ]
        weekdays = pd.bdate_range(
            ticker_returns.index[0], ticker_returns.index[-1]
        ).date
        expected |= {
            (ticker, date): ticker_returns.get(date)
            for date in weekdays
            if date not in observed_returns
        }
    returns_df = read_valid_returns(spark, messy_dir)
    imputed_df = imputation.impute_returns(returns_df)
    assert {row[:2]: row.hidden_return for row in imputed_df.collect()} == expected

    perturbed_df = returns_df.join(
        imputed_df, ["ticker", "trade_date"], "left"
    ).selectExpr(
        "ticker",
        "trade_date",
        "IF(hidden_return IS NULL, daily_return, 0.4) AS daily_return",
    )
    reimputed_df = imputation.impute_returns(perturbed_df)
    assert_same_rows(
        reimputed_df.drop("hidden_return"), imputed_df.drop("hidden_return")
    )
