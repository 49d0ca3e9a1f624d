"""Window specs partitioned by ticker.

They are applied only after bar versions have been deduplicated. A ticker then has about one row
per calendar day, so each partition fits in a task regardless of how often the ticker was polled.
"""

from pyspark.sql import Window, WindowSpec


def ticker_window() -> WindowSpec:
    return Window.partitionBy("ticker")


def ticker_date_window() -> WindowSpec:
    return ticker_window().orderBy("trade_date")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a window over all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)
