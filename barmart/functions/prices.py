"""Column expressions for validating prices and computing and checking returns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, try_divide, when

PRICE_COLUMNS = ("open", "high", "low", "close")

# Trading days per year, and the largest absolute daily return considered plausible.
TRADING_DAYS = 252
MAX_ABS_RETURN = 0.5

# Annualizes a daily standard deviation.
ANNUALIZATION_FACTOR = math.sqrt(TRADING_DAYS)


def is_valid_price(col_name: str) -> Column:
    """Return whether a value is finite and positive. The result is never null.

    Spark sorts NaN above infinity, so two comparisons suffice and both push down to Parquet.
    """
    value = col(col_name)
    return value.isNotNull() & (value > 0) & (value < math.inf)


def price_or_null(col_name: str) -> Column:
    return when(is_valid_price(col_name), col(col_name))


def nan_to_null(col_name: str) -> Column:
    return nanvl(col_name, lit(None))


def is_extreme_return(daily_return: Column | str) -> Column:
    """Return whether the absolute return exceeds `MAX_ABS_RETURN`, or null for null input."""
    return F.abs(daily_return) > MAX_ABS_RETURN


def change(end_price: Column | str, start_price: Column | str) -> Column:
    """Compute the simple return between two prices, or null if `start_price` is null or zero."""
    return try_divide(end_price, start_price) - 1


def relative_strength(gains: Column, losses: Column) -> Column:
    """Return gains as a percentage of gains plus losses (RSI), or null if there are no losses."""
    return when(losses > 0, 100 * gains / (gains + losses))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
