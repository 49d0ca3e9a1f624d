"""Estimates and forecasts from fitted models."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barmart.models.betas import bootstrap_betas, robust_betas
from barmart.models.components import dominant_factor
from barmart.models.faults import flag_bad_bars
from barmart.models.forecasts import forecast_direction, forecast_volatility
from barmart.models.garch import fit_garch
from barmart.models.imputation import impute_returns
from barmart.models.regimes import label_regimes
from barmart.models.sectors import infer_sectors
from barmart.models.segments import assign_segments, segment_features
from barmart.operators.bars import ALL_FIELDS, CLOSE_AND_VOLUME
from barmart.operators.metrics import compute_returns
from barmart.queries.inputs import read_bars, read_master, read_valid_returns
from barmart.sources.inputs import read_input

# Train/test cutoff: models train on bars before this date and forecast from it onwards.
FORECAST_FROM = dt.date(2025, 1, 1)


def principal_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's loading on the first principal component of returns."""
    return dominant_factor(read_valid_returns(spark, data_dir))


def robust_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betas robust to bad ticks and unadjusted splits, without dropping any returns."""
    return robust_betas(compute_returns(read_bars(spark, data_dir)))


def bootstrap_beta_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beta with its uncertainty, estimated by bootstrapping trading days."""
    return bootstrap_betas(read_valid_returns(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's forecast and realised volatility over the next 20 returns."""
    return forecast_volatility(read_valid_returns(spark, data_dir), FORECAST_FROM)


def next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each security's next close is higher, and the actual outcome."""
    return forecast_direction(read_bars(spark, data_dir), FORECAST_FROM)


def sector_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sectors for unlabelled securities and for a holdout validation set."""
    return infer_sectors(
        read_valid_returns(spark, data_dir), read_master(spark, data_dir)
    )


def security_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster securities into five segments by beta, volatility and traded value."""
    return assign_segments(
        segment_features(read_bars(spark, data_dir, CLOSE_AND_VOLUME))
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per security and forecast next-day volatility."""
    return fit_garch(read_valid_returns(spark, data_dir))


def missing_return_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing returns, plus a holdout set of known returns for validation."""
    return impute_returns(read_valid_returns(spark, data_dir))


def bad_bar_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars that are anomalous for their security despite a return within the valid range."""
    actions = read_input(spark, data_dir, "corporate_actions")
    return flag_bad_bars(read_bars(spark, data_dir, ALL_FIELDS), actions)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with its security's volatility regime: calm or turbulent."""
    return label_regimes(read_bars(spark, data_dir))
