"""Equal-weighted market returns and each security's exposure to them.

Returns stay in long format. The market series has one row per calendar day regardless of the
number of securities, so it is safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_distinct,
    covar_pop,
    expr,
    product,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    row_number,
    sqrt,
    stddev_samp,
    trunc,
    try_divide,
    var_pop,
    when,
)

from barmart.functions.prices import TRADING_DAYS, clamp
from barmart.functions.windows import (
    ticker_date_window,
    cumulative_window,
    ticker_window,
)
from barmart.operators.bars import BAR_KEY
from barmart.operators.rolling import (
    moving_sum,
    sum_squared_deviations,
    with_moving_sums,
)

# Decimal places of the factor mart's beta, daily alpha and annual alpha.
BETA_PLACES = 3
ALPHA_PLACES = 5
ANNUAL_ALPHA_PLACES = 4

FACTOR_SCHEMA = "ticker string, beta double, alpha_daily double, ann_alpha double"

# Minimum number of returns required by most estimates.
MIN_RETURNS = 60

INDEX_BASE = 100

# Below these thresholds, a residual standard error or a regressor's share of independent variance
# is treated as floating-point noise.
_MIN_SPREAD = 1e-9
_COLLINEARITY_TOLERANCE = 1e-12


def compute_market_returns(returns_df: DataFrame) -> DataFrame:
    """Compute each day's mean return (`market`), return `dispersion` and `ticker_count`."""
    return returns_df.groupBy("trade_date").agg(
        avg("daily_return").alias("market"),
        stddev_samp("daily_return").alias("dispersion"),
        F.count("*").alias("ticker_count"),
    )


def with_market_return(
    returns_df: DataFrame, market_df: DataFrame | None = None
) -> DataFrame:
    """Add the daily `market` return (default: the mean of `returns_df`), null on unmatched days."""
    market_df = compute_market_returns(returns_df) if market_df is None else market_df
    return returns_df.join(
        broadcast(market_df.select("trade_date", "market")), "trade_date", "left"
    )


def fit_market_model(
    returns_df: DataFrame, group_cols: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Fit an OLS regression of `daily_return` on `market` per group, using rows that have both.

    `beta` and `alpha` are null unless the market varies. `market_spread` and `return_spread` are
    sums of squared deviations, exactly 0 for constant values.
    """
    regression_cols = "daily_return", "market"

    def zero_if_constant(col_name: str, sum_squares: Column) -> Column:
        return when(F.min(col_name) < F.max(col_name), sum_squares).otherwise(0.0)

    return (
        returns_df.groupBy(*group_cols)
        .agg(
            regr_count(*regression_cols).alias("return_count"),
            regr_avgx(*regression_cols).alias("mean_market"),
            regr_avgy(*regression_cols).alias("mean_return"),
            regr_sxy(*regression_cols).alias("joint_spread"),
            zero_if_constant("market", regr_sxx(*regression_cols)).alias(
                "market_spread"
            ),
            zero_if_constant("daily_return", regr_syy(*regression_cols)).alias(
                "return_spread"
            ),
        )
        .withColumn("beta", try_divide("joint_spread", "market_spread"))
        .withColumn("alpha", expr("mean_return - beta * mean_market"))
    )


def count_duplicates_and_securities(fact_df: DataFrame) -> tuple[int, int]:
    """Count duplicate (ticker, day) rows and securities with a return in a single scan.

    Each ticker-month's days are encoded as a bitmap, so only about 1/20 of the rows are shuffled.
    """
    monthly_df = fact_df.groupBy("ticker", trunc("trade_date", "month")).agg(
        expr(
            "count(*) - bit_count(bit_or(1L << coalesce(day(trade_date), 0))) AS surplus"
        ),
        F.count("daily_return").alias("returns"),
    )
    total_exprs = (
        "coalesce(sum(surplus), 0)",
        "count(DISTINCT IF(returns > 0, ticker, NULL))",
    )
    return tuple(monthly_df.selectExpr(*total_exprs).first())


def compute_complete_day_exposure(
    fact_df: DataFrame, security_count: int | None = None
) -> DataFrame:
    """Estimate the factor model's beta and alpha using days on which every security has a return.

    Each security with a return gets a row, with nulls where the estimate is undefined. `fact_df`
    must be unique by ticker and day. Pass `security_count`, the number of securities with a
    return, to save a scan.
    """
    returns_df = fact_df.filter("daily_return IS NOT NULL").select(
        *BAR_KEY, "daily_return"
    )
    market_df = compute_market_returns(returns_df.filter("NOT isnan(daily_return)"))
    universe_size = (
        _universe_size(returns_df) if security_count is None else security_count
    )
    complete_days_df = market_df.filter(col("ticker_count") == universe_size)
    return fit_market_model(with_market_return(returns_df, complete_days_df)).select(
        "ticker",
        F.round("beta", BETA_PLACES).alias("beta"),
        F.round("alpha", ALPHA_PLACES).alias("alpha_daily"),
        F.round(TRADING_DAYS * col("alpha"), ANNUAL_ALPHA_PLACES).alias("ann_alpha"),
    )


def build_market_series(returns_df: DataFrame) -> DataFrame:
    """Build the daily market series with dispersion, missing ticker count and a compounded index."""
    # An unpartitioned window is safe here because its input has only one row per calendar day.
    growth = product(1 + col("market")).over(
        cumulative_window(Window.orderBy("trade_date"))
    )
    return compute_market_returns(returns_df).select(
        "trade_date",
        "ticker_count",
        (_universe_size(returns_df) - col("ticker_count")).alias("missing_tickers"),
        col("market").alias("market_return"),
        "dispersion",
        (INDEX_BASE * growth).alias("index_level"),
    )


def compute_available_day_exposure(
    returns_df: DataFrame, min_returns: int = 20
) -> DataFrame:
    """Estimate beta, alpha, R-squared and beta's standard error on each security's available days.

    Use this when listings and gaps leave no day on which every security has a return.
    """
    count = col("return_count")
    market_sum_squares = col("market_spread")
    residual_sum_squares = expr("greatest(return_spread - beta * joint_spread, 0)")
    estimates = {
        "beta": col("beta"),
        "alpha_daily": col("alpha"),
        "r_squared": 1 - try_divide(residual_sum_squares, "return_spread"),
        "beta_error": sqrt(
            try_divide(residual_sum_squares, (count - 2) * market_sum_squares)
        ),
    }
    is_defined = (count >= min_returns) & (market_sum_squares > 0)
    return fit_market_model(with_market_return(returns_df)).select(
        "ticker",
        count,
        *(when(is_defined, value).alias(name) for name, value in estimates.items()),
    )


def compute_rolling_exposure(returns_df: DataFrame, rows: int = 60) -> DataFrame:
    """Compute rolling beta and market correlation over each security's last `rows` returns."""
    market = col("market")
    security = col("daily_return")
    terms = {
        "x": market,
        "y": security,
        "xx": market * market,
        "yy": security * security,
        "xy": market * security,
    }
    x, y, xx, yy, xy = (moving_sum(name, rows) for name in terms)
    sxy = xy - x * y / rows
    sxx = sum_squared_deviations(xx, x, rows)
    syy = sum_squared_deviations(yy, y, rows)
    beta = try_divide(sxy, sxx)
    correlation = clamp(try_divide(sxy, sqrt(sxx * syy)), -1, 1)
    return (
        with_moving_sums(
            with_market_return(returns_df).withColumns(terms),
            dict.fromkeys(terms, [rows]),
        )
        .withColumn("return_no", row_number().over(ticker_date_window()))
        .filter(col("return_no") >= rows)
        .select(*BAR_KEY, beta.alias(f"beta_{rows}"), correlation.alias(f"corr_{rows}"))
    )


def compute_two_factor_exposure(
    returns_df: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Regress returns on the market return and the sector's excess return.

    Requires a `sector` column. Estimates are null if the regressors are constant or collinear.
    """
    # Means and covariances of the market return (m), sector excess (e) and security return (r).
    moments = {
        "m": avg("market"),
        "e": avg("excess"),
        "r": avg("daily_return"),
        "mm": var_pop("market"),
        "ee": var_pop("excess"),
        "me": covar_pop("market", "excess"),
        "mr": covar_pop("market", "daily_return"),
        "er": covar_pop("excess", "daily_return"),
    }
    m, e, r, mm, ee, me, mr, er = map(col, moments)
    determinant = mm * ee - me * me
    is_solvable = determinant > _COLLINEARITY_TOLERANCE * (mm + ee) * (
        mm + ee + m * m + e * e
    )
    market_beta = when(is_solvable, (mr * ee - er * me) / determinant)
    sector_beta = when(is_solvable, (er * mm - mr * me) / determinant)
    return (
        _with_sector_excess(returns_df)
        .groupBy("ticker", "sector")
        .agg(
            F.count("*").alias("return_count"),
            *(value.alias(name) for name, value in moments.items()),
        )
        .filter(col("return_count") >= min_returns)
        .select(
            "ticker",
            "sector",
            "return_count",
            (r - market_beta * m - sector_beta * e).alias("alpha_daily"),
            market_beta.alias("market_beta"),
            sector_beta.alias("sector_beta"),
        )
    )


def with_residuals(returns_df: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Add the market-model `residual`, keeping only tickers with at least `min_returns` returns.

    `z_score` is the residual divided by the residual standard error. It is null if the fit is
    undefined or the standard error is effectively zero.
    """
    regression_aggs = {
        "return_count": F.count("*"),
        "beta": regr_slope("daily_return", "market"),
        "alpha": regr_intercept("daily_return", "market"),
    }
    count = col("return_count")
    residual = col("residual")
    std_error = col("spread")
    residual_sum_squares = F.sum(residual * residual).over(ticker_window())
    return (
        with_market_return(returns_df)
        .withColumns(
            {
                name: value.over(ticker_window())
                for name, value in regression_aggs.items()
            }
        )
        .filter(count >= min_returns)
        .withColumn("residual", expr("daily_return - alpha - beta * market"))
        .withColumn("spread", sqrt(try_divide(residual_sum_squares, count - 2)))
        .withColumn("z_score", when(std_error >= _MIN_SPREAD, residual / std_error))
        .select(*returns_df.columns, "residual", "z_score")
    )


def find_residual_outliers(
    returns_df: DataFrame, z_threshold: float = 4.0
) -> DataFrame:
    """Find returns more than `z_threshold` standard errors from their ticker's market-model fit."""
    return with_residuals(returns_df).filter(F.abs("z_score") > z_threshold)


def _universe_size(returns_df: DataFrame) -> Column:
    return returns_df.agg(count_distinct("ticker")).scalar()


def _with_sector_excess(returns_df: DataFrame) -> DataFrame:
    """Add `market` and the sector peers' mean `excess` return over it. Drop rows without peers."""
    sector_daily_df = returns_df.groupBy("trade_date", "sector").agg(
        F.sum("daily_return").alias("sector_sum"), F.count("*").alias("sector_size")
    )
    market_df = sector_daily_df.groupBy("trade_date").agg(
        expr("sum(sector_sum) / sum(sector_size) AS market")
    )
    return (
        returns_df.join(
            with_market_return(sector_daily_df, market_df), ["trade_date", "sector"]
        )
        .filter("sector_size > 1")
        .withColumn(
            "excess", expr("(sector_sum - daily_return) / (sector_size - 1) - market")
        )
    )
