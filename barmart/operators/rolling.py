"""Per-ticker moving sums and exponential smoothing using native Spark window functions."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, floor, least, lit, when

from barmart.functions.windows import preceding_window, cumulative_window, ticker_window

# A sum of squared deviations below this fraction of the raw sum of squares is rounding error.
_ROUNDING_TOLERANCE = 1e-14

# Small enough that decay ** -rows stays well within the range of a double for decay >= 0.6.
_SMOOTHING_BLOCK_SIZE = 512


def series_window(df: DataFrame) -> str:
    """Return a per-ticker SQL window spec ordered by date, with close and volume as tiebreakers."""
    tiebreakers = [
        f"{name} NULLS LAST" for name in ("close", "volume") if name in df.columns
    ]
    return f"PARTITION BY ticker ORDER BY {', '.join(['trade_date', *tiebreakers])}"


def with_moving_sums(
    df: DataFrame, window_sizes: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Add per-ticker moving sums of non-null columns; access them with `moving_sum`.

    Spark recomputes a sliding frame for every row. Here a 20-row sum is instead a 4-row sum plus
    that sum lagged by 4, 8, 12 and 16 rows, which takes about 2 * sqrt(n) steps instead of n.
    Nothing is subtracted, so unlike with running totals, an outlier cannot degrade precision
    after it leaves the window.
    """
    window = series_window(df)

    def strided_sum(name: str, rows: int, stride: int) -> str:
        lags = [
            f"lag({name}, {offset}, 0D) OVER ({window})"
            for offset in range(stride, rows, stride)
        ]
        return " + ".join([name, *lags])

    block_sums, window_sums = [], []
    for name, sizes in window_sizes.items():
        block_col, block_size = f"_{name}_block", _choose_block_size(sizes)
        block_sums.append(f"{strided_sum(name, block_size, 1)} AS {block_col}")
        window_sums += [
            f"{strided_sum(block_col, n, block_size)} AS {name}_sum_{n}" for n in sizes
        ]
    return df.selectExpr("*", *block_sums).selectExpr(*df.columns, *window_sums)


def moving_sum(col_name: str, rows: int) -> Column:
    return col(f"{col_name}_sum_{rows}")


def moving_mean(col_name: str, rows: int) -> Column:
    """Return the moving mean, with partial windows at the start. Needs row numbers in `bar_no`."""
    return moving_sum(col_name, rows) / least("bar_no", lit(rows))


def sum_squared_deviations(
    sum_squares: Column, total: Column, count: Column | int
) -> Column:
    """Return the sum of squared deviations from the mean; exactly 0 for constant values."""
    sum_sq_dev = sum_squares - total * total / count
    return when(sum_sq_dev > _ROUNDING_TOLERANCE * sum_squares, sum_sq_dev).otherwise(
        0.0
    )


def with_exponential_smoothing(df: DataFrame, decays: Mapping[str, float]) -> DataFrame:
    """Replace each column x in `decays` with y[t] = decay * y[t - 1] + x[t], per ticker.

    `df` must have row numbers in `bar_no`. The recurrence is computed as a running sum of
    x / decay ** row, then rescaled. To avoid overflow the sum restarts in each block, and the
    final values of earlier blocks are carried forward, so the full history is included.
    """
    block_offset = col("bar_no") % _SMOOTHING_BLOCK_SIZE
    block_window = cumulative_window(
        Window.partitionBy("ticker", "_block").orderBy("bar_no")
    )
    history_window = preceding_window(ticker_window().orderBy("_block", "bar_no"))

    def smooth_within_block(name: str) -> Column:
        decay_factor = F.pow(decays[name], block_offset)
        return F.sum(col(name) / decay_factor).over(block_window) * decay_factor

    def add_carryover(name: str) -> Column:
        block_ends = collect_list(
            when(block_offset == _SMOOTHING_BLOCK_SIZE - 1, col(name))
        ).over(history_window)
        block_decay = decays[name] ** _SMOOTHING_BLOCK_SIZE
        carryover = aggregate(
            block_ends, lit(0.0), lambda acc, x: acc * block_decay + x
        )
        return col(name) + F.pow(decays[name], block_offset + 1) * carryover

    return (
        df.withColumn("_block", floor(col("bar_no") / _SMOOTHING_BLOCK_SIZE))
        .withColumns({name: smooth_within_block(name) for name in decays})
        .withColumns({name: add_carryover(name) for name in decays})
        .drop("_block")
    )


def _choose_block_size(window_sizes: Sequence[int]) -> int:
    """Return the common divisor of the window sizes that needs the fewest lags."""
    gcd = math.gcd(*window_sizes)
    divisors = [rows for rows in range(1, gcd + 1) if gcd % rows == 0]
    return min(divisors, key=lambda rows: rows + max(window_sizes) // rows)
