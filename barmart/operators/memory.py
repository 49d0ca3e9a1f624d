"""Limit the memory usage of Python workers without affecting results.

Arrow batches and Python workers use memory outside the JVM heap, which Spark neither tracks nor
spills.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maximum size of an Arrow batch sent to a Python worker. A row above the limit is not split.
ARROW_BATCH_BYTES = 1 << 20


@contextmanager
def small_transfers(spark: SparkSession) -> Iterator[None]:
    """Limit the size of Arrow batches sent to Python for jobs that run inside this context.

    By default, a batch of wide rows can reach 64 MB, and the JVM and worker hold several copies.
    Spark reads the limit at execution time, so it does not apply to a DataFrame that is defined
    inside the context but evaluated outside it.
    """
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY, None)
    spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        else:
            spark.conf.set(ARROW_BATCH_BYTES_KEY, previous_limit)


def release_memory_after(results: Iterator) -> Iterator:
    """Yield a task's results, then release unused memory to the operating system.

    Workers are reused, and Arrow's default allocator retains freed memory, so even NumPy cannot
    use it. Otherwise, each job would allocate on top of the memory retained from earlier jobs.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield from results
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()
