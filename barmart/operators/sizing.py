"""Partition sizing that keeps task size constant as the input grows.

Adaptive query execution (AQE) sizes tasks by compressed shuffle bytes, and never creates more
tasks than the session's shuffle partitions. Per-ticker operations hold uncompressed rows in several
sorts at once, so their partition count is derived from the input file size instead. This only
affects where rows are processed, never the result.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from barmart.sources.files import estimate_input_bytes
from barmart.sources.scratch import materialize

# Target input file bytes per task.
TASK_BYTES = 16 << 20


def is_large(df: DataFrame) -> bool:
    """Return whether the DataFrame's input files exceed the target size for one task."""
    return estimate_input_bytes(df) > TASK_BYTES


def repartition_if_large(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a large DataFrame by `key`, replacing the shuffle of a window or aggregation."""
    num_partitions = math.ceil(estimate_input_bytes(df) / TASK_BYTES)
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *key
    )


@contextmanager
def kept_as_spread(df: DataFrame) -> Iterator[DataFrame]:
    """Compute a DataFrame once for several jobs, which may group by its key without a shuffle.

    Checkpointing loses partitioning information, so a large DataFrame is persisted to disk instead.
    Spark recomputes the cached partitions of a lost executor.
    """
    if not is_large(df):
        yield materialize(df)
        return
    try:
        yield df.persist(StorageLevel.DISK_ONLY)
    finally:
        df.unpersist()
