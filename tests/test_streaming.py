"""Tests that streaming jobs produce correct tables regardless of arrival order or failure point."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from barmart.plans import refresh
from barmart.queries import read_reference_sql
from barmart.sources.inputs import read_input
from barmart.streaming.boards import CurrentMetrics, MoversBoard
from barmart.streaming.loads import HighWatermarkLoad, LatestBars
from barmart.streaming.monitors import DeliverySessions, QualityMonitor, RevisionAlerts
from tests.building import (
    day,
    utc_timestamp,
    landed,
    master,
    make_row,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows, run_sql
from tests.stopping import Stop, stop_at_commit


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


def process_batch(job, inbox, rows) -> None:
    rows.coalesce(1).write.mode("append").parquet(inbox)
    job.start(inbox).awaitTermination()


def process_batch_with_replay(job, inbox, rows) -> None:
    """Fail after the table writes but before Spark commits the batch, then restart to replay it."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise Stop

    failure_patch = mock.patch.object(job, "apply", apply_then_fail)
    with pytest.raises(StreamingQueryException, match="Stop"), failure_patch:
        process_batch(job, inbox, rows)
    job.start(inbox).awaitTermination()


@pytest.mark.parametrize(
    ("job_class", "static_input", "streamed_input", "query"),
    [
        (LatestBars, None, "raw_prices", "stream_stage_prices"),
        (CurrentMetrics, None, "raw_prices", "stream_daily_metrics"),
        (QualityMonitor, None, "raw_prices", "stream_quality_monitor"),
        (DeliverySessions, None, "raw_prices", "stream_delivery_sessions"),
        (MoversBoard, "security_master", "raw_prices", "stream_top_movers"),
        (RevisionAlerts, "raw_prices", "nightly_extracts", "stream_revision_alerts"),
    ],
)
def test_results_are_independent_of_arrival_order_and_replays(
    spark, warehouse, inbox, messy_dir, job_class, static_input, streamed_input, query
):
    static_dfs = [read_input(spark, messy_dir, static_input)] if static_input else []
    job = job_class(warehouse, *static_dfs)
    first_df, second_df = read_input(spark, messy_dir, streamed_input).randomSplit(
        [0.5, 0.5], seed=0
    )
    process_batch(job, inbox, first_df)
    process_batch_with_replay(job, inbox, second_df)
    assert_same_rows(job.result(), run_sql(messy_dir, read_reference_sql(query)))


def test_watermark_load_recovers_from_failure_between_table_commits(
    spark, warehouse, inbox, messy_dir
):
    raw_df = read_input(spark, messy_dir, "raw_prices")
    job = HighWatermarkLoad(warehouse)
    is_before_cutoff = col("ingested_at") < utc_timestamp(200)
    with pytest.raises(StreamingQueryException, match="Stop"), stop_at_commit(1):
        process_batch(job, inbox, raw_df.filter(is_before_cutoff))
    job.start(inbox).awaitTermination()
    process_batch_with_replay(job, inbox, raw_df.filter(~is_before_cutoff))

    expected = run_sql(messy_dir, read_reference_sql("stream_incremental_load"))
    assert_same_rows(job.result(), expected)
    assert warehouse.landing.read().count() == sum(
        expected["admitted_rows"].to_pylist()
    )


def test_quality_monitor_recovers_from_failure_between_table_commits(
    spark, warehouse, inbox
):
    job = QualityMonitor(warehouse)
    process_batch(job, inbox, landed(spark, [make_row("A", 1, 1.0)]))
    with pytest.raises(StreamingQueryException, match="Stop"), stop_at_commit(1):
        process_batch(
            job,
            inbox,
            landed(spark, [make_row("a", 1, None), make_row("A", 0, 1.0, at=1.5)]),
        )
    job.start(inbox).awaitTermination()
    assert collect_sorted_rows(job.result()) == [(day(1), 3, 1, 0, 1, 1, False)]


def test_watermark_load_skips_rows_already_loaded_by_batch_runs(
    spark, warehouse, inbox
):
    job = HighWatermarkLoad(warehouse)
    rows = [make_row("A", day_offset, 1.0) for day_offset in range(4)]
    refresh.load_full(warehouse, landed(spark, rows[:1]))
    process_batch(job, inbox, landed(spark, rows[:2]))
    refresh.load_incremental(warehouse, landed(spark, rows[:3]))
    process_batch(job, inbox, landed(spark, rows[2:]))
    assert collect_sorted_rows(warehouse.landing.read()) == rows


def test_single_ticker_batch_rewrites_only_its_bucket(
    spark, warehouse, inbox, messy_dir
):
    job = CurrentMetrics(warehouse)
    process_batch(job, inbox, read_input(spark, messy_dir, "raw_prices"))
    original_files = set(job.newest.read().inputFiles())
    process_batch(job, inbox, landed(spark, [make_row("FLAT", 500, 20.2)]))
    assert len(original_files - set(job.newest.read().inputFiles())) == 1
    assert job.result().filter("ticker = 'FLAT'").first().daily_return == 1.0


def test_interval_trigger_processes_files_as_they_arrive(spark, warehouse, inbox):
    job = LatestBars(warehouse)
    landed(spark, [make_row("A", 0, 1.0)]).write.parquet(inbox)
    streaming_query = job.start(inbox, every="100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        landed(spark, [make_row("a", 0, 2.0, at=5)]).write.mode("append").parquet(inbox)
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert collect_sorted_rows(job.result(), "ticker", "close") == [("A", 2.0)]


def test_late_row_merges_two_sessions(spark, warehouse, inbox):
    job = DeliverySessions(warehouse)
    process_batch(
        job,
        inbox,
        landed(spark, [make_row("A", 0, 1.0, at=0), make_row("a", 0, 1.0, at=10)]),
    )
    initial_sessions = collect_sorted_rows(job.result(), "first_at", "is_over")
    assert initial_sessions == [(utc_timestamp(0), True), (utc_timestamp(10), False)]
    process_batch(job, inbox, landed(spark, [make_row("A", 0, 1.0, at=5)]))
    assert collect_sorted_rows(job.result()) == [
        ("A", utc_timestamp(0), utc_timestamp(10), 3, False)
    ]


def test_correcting_previous_close_updates_top_movers(spark, warehouse, inbox):
    job = MoversBoard(warehouse, master(spark), places=1)
    rows = [
        make_row("A", 0, 8.0),
        make_row("A", 1, 10.0),
        make_row("B", 0, 10.0),
        make_row("B", 1, 10.0),
    ]
    process_batch(job, inbox, landed(spark, rows))
    assert collect_sorted_rows(job.result(), "ticker", "daily_return") == [("A", 0.25)]
    process_batch(job, inbox, landed(spark, [make_row("B", 0, 20.0, at=3)]))
    assert collect_sorted_rows(job.result(), "ticker", "daily_return") == [("B", -0.5)]


def test_revision_alerts_build_bars_once_and_prune_partitions_per_batch(
    spark, warehouse
):
    job = RevisionAlerts(
        warehouse,
        landed(spark, [make_row("A", day_offset, 10.0) for day_offset in range(90)]),
    )
    original_read_parts_of = job.stored_bars.read_parts_of
    partitions_read = []

    def record_partitions_read(rows):
        stored_df = original_read_parts_of(rows)
        partitions_read.append({file.split("/")[-2] for file in stored_df.inputFiles()})
        return stored_df

    job.stored_bars.read_parts_of = record_partitions_read
    for batch_id, day_offset in enumerate([3, 70]):
        job.apply(landed(spark, [make_row("A", day_offset, 11.0, at=100)]), batch_id)
    assert partitions_read == [{"part=2024-01-01"}, {"part=2024-03-01"}]
    assert job.stored_bars.version() == 1
    assert collect_sorted_rows(job.result(), "trade_date") == [(day(3),), (day(70),)]


def test_batch_bytes_splits_backlog_into_micro_batches(spark, warehouse, inbox):
    for day_offset in range(3):
        landed(spark, [make_row("A", day_offset, 1.0)]).coalesce(1).write.mode(
            "append"
        ).parquet(inbox)
    job = LatestBars(warehouse)
    job.start(inbox, batch_bytes=1).awaitTermination()
    assert job.bars.version() == job.result().count() == 3
