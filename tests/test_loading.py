import itertools

import pytest

from barmart.operators import loading
from barmart.operators.corrections import split_batches
from barmart.operators.skew import HOT_KEY_THRESHOLD
from barmart.plans import refresh
from barmart.sources.inputs import read_input
from tests import messy
from tests.building import (
    NAN,
    naive_timestamp,
    day,
    utc_timestamp,
    landed,
    make_row,
    collect_sorted_rows,
)


@pytest.fixture(params=[HOT_KEY_THRESHOLD, 2], ids=["ordinary tickers", "hot tickers"])
def admitted(request, spark):
    def collect_admitted_keys(existing_rows, incoming_rows) -> list[tuple]:
        watermarks_df = loading.compute_watermarks(landed(spark, existing_rows))
        flagged_df = loading.with_admitted_flag(
            landed(spark, incoming_rows), watermarks_df, request.param
        )
        return collect_sorted_rows(flagged_df.filter("admitted"), "ticker", "date")

    return collect_admitted_keys


def test_admits_only_rows_strictly_after_watermark(admitted):
    incoming_rows = [make_row("A", offset, 1.0, at=9) for offset in (1, 2, 2.25, 3)]
    assert admitted([make_row("A", 2, None)], incoming_rows) == [
        ("A", naive_timestamp(2.25)),
        ("A", naive_timestamp(3)),
    ]


def test_watermarks_are_tracked_per_raw_ticker(admitted):
    incoming_rows = [make_row(ticker, 0, 1.0, at=9) for ticker in ("A", "a", "A ")]
    assert admitted([make_row("A", 2, 1.0)], incoming_rows) == [
        ("A ", naive_timestamp(0)),
        ("a", naive_timestamp(0)),
    ]


def test_admits_duplicates_within_batch_but_not_from_later_batch(admitted):
    incoming_rows = [
        make_row("A", 3, 1.0, at=4),
        make_row("A", 3, 1.0, at=4),
        make_row("A", 3, 2.0, at=4.0001),
    ]
    assert admitted([], incoming_rows) == [("A", naive_timestamp(3))] * 2


def test_null_ticker_has_no_watermark_and_null_date_never_exceeds_watermark(admitted):
    existing_rows = [make_row(None, 5, 1.0), make_row("A", 5, 1.0)]
    incoming_rows = [
        make_row(None, 1, 1.0),
        make_row("A", 6, 1.0, date=None),
        make_row("B", 6, 1.0, date=None),
    ]
    assert admitted(existing_rows, incoming_rows) == [
        (None, naive_timestamp(1)),
        ("B", None),
    ]


def test_multi_batch_load_matches_sequential_loads(admitted):
    rows = sorted(messy.tables(seed=2)["raw_prices"], key=lambda r: r.ingested_at)
    watermarks, expected = {}, []
    for _, batch in itertools.groupby(rows, key=lambda r: r.ingested_at):
        new_keys = [
            (r.ticker, r.date)
            for r in batch
            if r.date > watermarks.get(r.ticker, naive_timestamp(-999))
        ]
        watermarks.update(sorted(new_keys))
        expected += new_keys
    assert admitted([], rows) == sorted(expected)


def test_to_landing_schema_matches_columns_by_name_and_converts_nan_to_null(spark):
    df = landed(spark, [make_row("A", 0, NAN, open=2.0)])
    reordered_df = df.selectExpr("'x' AS extra", *reversed(df.columns))
    assert collect_sorted_rows(loading.to_landing_schema(reordered_df)) == [
        make_row("A", 0, None, open=2.0)
    ]


def test_find_skipped_rows_reports_late_bars_and_changed_closes(spark):
    existing_rows = [make_row("A", 0, 10.0), make_row("A", 2, 12.0)]
    nightly_rows = [
        make_row("A", 0, 10.0, at=5),
        make_row("A", 1, 11.0, at=5),
        make_row("A", 1, 11.0, at=5),
        make_row("A", 2, 12.5, at=5),
        make_row("A", 2, None, at=5),
        make_row("A", 3, 13.0, at=5),
        make_row("A", 3, 13.5, at=6),
    ]
    assert collect_sorted_rows(
        loading.find_skipped_rows(
            landed(spark, existing_rows), landed(spark, nightly_rows)
        )
    ) == [
        ("A", day(1), utc_timestamp(5), 11.0, None, "lost_bar"),
        ("A", day(2), utc_timestamp(5), 12.5, 12.0, "lost_correction"),
        ("A", day(3), utc_timestamp(6), 13.5, 13.0, "lost_correction"),
    ]


def test_split_batches_returns_complete_batches_in_ingestion_order(spark, messy_dir):
    extracts_df = read_input(spark, messy_dir, "nightly_extracts")
    batches = [
        collect_sorted_rows(batch_df, "ingested_at")
        for batch_df in split_batches(extracts_df)
    ]
    assert batches == [
        list(batch)
        for _, batch in itertools.groupby(
            collect_sorted_rows(extracts_df, "ingested_at")
        )
    ]


def test_stored_watermarks_are_reused_until_landing_table_changes(spark, warehouse):
    refresh.load_incremental(warehouse, landed(spark, [make_row("A", 1, 1.0)]))
    refresh.load_incremental(
        warehouse, landed(spark, [make_row("A", 0, 1.0), make_row("B", 2, 1.0)])
    )
    watermarks_df = refresh.get_current_watermarks(warehouse)
    assert collect_sorted_rows(watermarks_df) == [
        ("A", naive_timestamp(1)),
        ("B", naive_timestamp(2)),
    ]
    assert {refresh.WATERMARKS in file for file in watermarks_df.inputFiles()} == {True}

    refresh.load_full(warehouse, landed(spark, [make_row("C", 3, 1.0)]))
    assert collect_sorted_rows(refresh.get_current_watermarks(warehouse)) == [
        ("C", naive_timestamp(3))
    ]
