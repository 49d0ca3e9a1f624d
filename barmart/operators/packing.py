"""Pack each ticker's history into one row of arrays for numerical processing.

A packed row's size is bounded by the calendar, so Spark can safely shuffle and batch these rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    size,
    sort_array,
    struct,
    unix_date,
)

SERIES_PER_BATCH = 512


def pack_series(
    df: DataFrame,
    value_cols: Sequence[str] = ("daily_return",),
    key_cols: Sequence[str] = ("ticker",),
    min_rows: int = 1,
) -> DataFrame:
    """Collect each key's rows into a sorted `day` array (epoch days) and parallel value arrays."""
    entry = struct(unix_date("trade_date").alias("day"), *value_cols)
    packed_df = df.groupBy(*key_cols).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    array_cols = [f"entries.{name}" for name in ("day", *value_cols)]
    return packed_df.where(size("entries") >= min_rows).select(*key_cols, *array_cols)


def map_series(
    packed_df: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply `func` to small, non-empty batches of packed rows."""
    return packed_df.mapInPandas(lambda pdfs: map(func, iter_batches(pdfs)), schema)


def iter_batches(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split a partition's rows into batches small enough to convert to dense matrices."""
    for pdf in pdfs:
        for start in range(0, len(pdf), SERIES_PER_BATCH):
            yield pdf.iloc[start : start + SERIES_PER_BATCH].reset_index(drop=True)


def build_calendar(packed_df: DataFrame) -> np.ndarray:
    """Return the sorted, distinct days on which any series has a value."""
    days_df = packed_df.select(explode("day").alias("day")).distinct()
    return np.sort(days_df.toArrow()["day"].to_numpy())


def align_to_calendar(
    days: pd.Series, values: pd.Series, calendar: np.ndarray
) -> np.ndarray:
    """Build a series-by-day matrix with NaN for missing values. All days must be in `calendar`."""
    matrix = np.full((len(days), len(calendar)), np.nan)
    for row, (series_days, series_values) in enumerate(zip(days, values)):
        matrix[row, np.searchsorted(calendar, series_days)] = series_values
    return matrix


def to_padded_matrix(values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of shape (time steps, series) and a mask of non-padding entries.

    This layout lets each step of a recurrence be vectorized across all series in a batch.
    """
    lengths = values.map(len).to_numpy()
    mask = np.arange(lengths.max())[:, None] < lengths
    matrix = np.zeros(mask.shape)
    matrix.T[mask.T] = np.concatenate(values.to_list())
    return matrix, mask
