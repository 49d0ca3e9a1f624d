"""Tests for Arrow batch limits, memory release in Python tasks and session config restoration."""

import pyarrow as pa
import pytest

from barmart.operators import memory


def test_small_transfers_limits_arrow_batch_size_without_data_loss(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [sum(map(len, batch["text"].to_pylist()))]})

    text_df = spark.range(500, numPartitions=1).selectExpr(
        "lpad(string(id), 10000, 'x') AS text"
    )
    with memory.small_transfers(spark):
        sizes = [
            row.bytes
            for row in text_df.mapInArrow(measure_batch_sizes, "bytes long").collect()
        ]
    assert (
        sum(sizes) == 500 * 10_000 and max(sizes) <= memory.ARROW_BATCH_BYTES + 10_000
    )


@pytest.mark.parametrize("before", [None, "32m"])
def test_batch_limit_is_restored_after_exception(spark, before):
    session = spark.newSession()
    if before:
        session.conf.set(memory.ARROW_BATCH_BYTES_KEY, before)
    with pytest.raises(KeyError), memory.small_transfers(session):
        raise KeyError
    assert session.conf.get(memory.ARROW_BATCH_BYTES_KEY, None) == before


def test_system_allocator_is_used_only_during_task():
    original_backend = pa.default_memory_pool().backend_name
    backend_names = (pa.default_memory_pool().backend_name for _ in range(2))
    assert list(memory.release_memory_after(backend_names)) == ["system"] * 2
    assert pa.default_memory_pool().backend_name == original_backend
