"""Reshaped price series, additional indicators, trading signals and sector aggregates."""

from pyspark.sql import DataFrame, SparkSession

from barmart.operators import metrics, reshaping, risk, sectors, signals
from barmart.operators.bars import ALL_FIELDS, CLOSE_AND_VOLUME, filter_valid_rows
from barmart.operators.reports import rank_movers_by_sector
from barmart.operators.securities import with_sector
from barmart.queries.inputs import (
    read_bars,
    read_landed,
    read_master,
    read_valid_returns,
)
from barmart.sources.inputs import read_input


def business_day_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each ticker's closes over a complete business-day calendar."""
    return reshaping.fill_business_days(read_bars(spark, data_dir))


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closes for splits and dividends so they are comparable across ex-dates."""
    actions = read_input(spark, data_dir, "corporate_actions")
    return reshaping.adjust_for_actions(
        read_bars(spark, data_dir).drop("ingested_at"), actions
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly and monthly bars with their returns."""
    return reshaping.roll_up_periods(read_bars(spark, data_dir, ALL_FIELDS))


def monthly_return_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly returns to one row per security and year, with one column per month."""
    return reshaping.pivot_monthly_returns(_read_month_end_closes(spark, data_dir))


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI with Wilder's smoothing instead of the fact table's simple averages."""
    return metrics.compute_wilder_rsi(read_bars(spark, data_dir))


def exponential_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted forms of the fact table's moving averages and volatility."""
    return metrics.compute_exponential_indicators(read_bars(spark, data_dir))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a security's 20-bar SMA crosses its 50-bar SMA."""
    return signals.find_crossovers(read_bars(spark, data_dir))


def sma_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a strategy that is long only while the 20-bar SMA is above the 50-bar SMA."""
    return signals.backtest_crossover_rule(read_bars(spark, data_dir))


def security_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annualised return and volatility, their ratio, tail loss and drawdown per security."""
    return signals.compute_risk_summary(read_valid_returns(spark, data_dir))


def loss_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 99% VaR breaches per security and year, using a trailing window of 250 returns."""
    return risk.backtest_value_at_risk(read_valid_returns(spark, data_dir))


def yearly_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a security closes at a new 52-week high or low."""
    return signals.find_new_highs_and_lows(read_bars(spark, data_dir))


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly deciles by trailing six-month return, with each decile's forward return."""
    return signals.build_momentum_portfolios(_read_month_end_closes(spark, data_dir))


def sector_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traded value by point-in-time sector and month, with subtotals."""
    bars = sectors.with_point_in_time_sector(
        read_bars(spark, data_dir, CLOSE_AND_VOLUME),
        read_master(spark, data_dir),
        read_input(spark, data_dir, "security_changes"),
    )
    return sectors.roll_up_turnover(bars)


def sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sector breadth: advancers, decliners, typical return and closes above SMA."""
    return sectors.compute_breadth(
        read_bars(spark, data_dir), read_master(spark, data_dir)
    )


def movers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movers per sector and day."""
    return rank_movers_by_sector(_read_sector_returns(spark, data_dir))


def rsi_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-bar forward returns per sector for oversold, neutral and overbought RSI."""
    return sectors.compute_rsi_forward_returns(
        read_bars(spark, data_dir), read_master(spark, data_dir)
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the tail quantiles and median of daily returns per sector and year."""
    return sectors.estimate_quantiles(_read_sector_returns(spark, data_dir))


def _read_month_end_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshaping.get_month_end_closes(
        filter_valid_rows(read_landed(spark, data_dir))
    )


def _read_sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    returns = metrics.compute_returns(read_bars(spark, data_dir))
    return with_sector(returns, read_master(spark, data_dir))
