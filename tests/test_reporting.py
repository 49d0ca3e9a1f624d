"""Tests for mart reports and on-demand run requests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barmart.errors import BadRequestError
from barmart.operators.bars import filter_valid_rows
from barmart.operators.requests import get_closes_as_of_request
from barmart.plans import refresh, reporting
from barmart.sources.schemas import RUN_REQUESTS
from tests.building import (
    day,
    make_df,
    make_price_history,
    utc_timestamp,
    landed,
    master,
    make_row,
    collect_sorted_rows,
)

PRICES = [
    *make_price_history("A", [10.0, 11.0, 10.0, 10.1]),
    *make_price_history("B", [20.0, 24.0, 20.0, 18.0]),
    *make_price_history("GONE", [5.0, 50.0]),
    make_row("NEW", 3, 7.0),
]


def make_run_requests_df(spark, *request_args):
    rows = [
        (request_id, *args, utc_timestamp(9))
        for request_id, args in enumerate(request_args)
    ]
    return make_df(spark, RUN_REQUESTS, rows)


def read_report_lines(warehouse, report_name: str) -> list[str]:
    (file,) = Path(warehouse.folder.path(f"reports/{report_name}")).glob("*.csv")
    return file.read_text().splitlines()


def test_size_requests_sizes_valid_requests_and_records_rejections(spark, warehouse):
    requests_df = make_run_requests_df(
        spark,
        (["A", "A", "GONE"], 2),
        ([], None),
        (["GONE"], 1),
        (["a", None, "A"], 5),
        (["X"], 0),
    )
    assert collect_sorted_rows(
        reporting.size_requests(warehouse, landed(spark, PRICES), requests_df)
    ) == [
        (0, "ok", 0, 2, 1, day(2), day(3)),
        (1, "ok", 0, 11, 4, day(0), day(3)),
        (2, "ok", 0, 0, 0, None, None),
        (3, "unknown_ticker", 2, None, None, None, None),
        (4, "bad_days", 1, None, None, None, None),
    ]
    assert collect_sorted_rows(reporting.rejected_requests_table(warehouse).read()) == [
        (3, "unknown_ticker", [None, "a"]),
        (4, "bad_days", ["X"]),
    ]


def test_quality_gate_and_market_returns_are_computed_per_request(spark, warehouse):
    requests_df = make_run_requests_df(
        spark, (["A"], None), (["A", "GONE"], None), (["A", "GONE"], 3), (["X"], 9)
    )
    result_df = reporting.serve_requests(warehouse, landed(spark, PRICES), requests_df)
    assert collect_sorted_rows(result_df) == [
        (0, "A", True, 3, 1.0, 0.0),
        (1, "A", False, 1, None, None),
        (1, "GONE", False, 1, None, None),
        (2, "A", True, 2, 1.0, 0.0),
    ]


def test_serve_request_accumulates_results_and_raises_on_rejection(spark, warehouse):
    refresh.load_full(warehouse, landed(spark, PRICES))
    reporting.serve_request(warehouse, ["A"], 5)
    reporting.serve_request(warehouse, ["A", "B"], 5)
    with pytest.raises(BadRequestError, match="no bars for: X"):
        reporting.serve_request(warehouse, ["A", "X"], 5)
    exposure_table = reporting.request_exposure_table(warehouse)
    assert collect_sorted_rows(exposure_table.read(), "request_id", "ticker") == [
        (1, "A"),
        (2, "A"),
        (2, "B"),
    ]
    assert collect_sorted_rows(
        reporting.rejected_requests_table(warehouse).read(), "request_id"
    ) == [(3,)]

    reporting.serve_request(warehouse, ["B"], 5, request_id=2)
    assert collect_sorted_rows(exposure_table.read(), "request_id", "ticker") == [
        (1, "A"),
        (2, "B"),
    ]


def test_fact_has_sorted_monthly_partitions_and_movers_read_only_the_latest(
    spark, warehouse
):
    rows = [
        bar
        for ticker in ("É", "B", "A")
        for bar in make_price_history(ticker, [10.0] * 70)
    ]
    refresh.load_full(warehouse, landed(spark, rows[::-1]))
    refresh.build_models(warehouse, master(spark))
    for file in warehouse.fact.read().inputFiles():
        arrow_table = pq.read_table(
            file.removeprefix("file://"), columns=["ticker", "trade_date"]
        )
        keys = [tuple(key.values()) for key in arrow_table.to_pylist()]
        assert keys == sorted(keys)
        assert len({date.month for _, date in keys}) == 1
    scanned_files = [
        f
        for f in reporting.read_latest_movers(warehouse).inputFiles()
        if "fct_daily" in f
    ]
    assert {Path(file).parent.name for file in scanned_files} == {"part=2024-03-01"}


def test_as_of_closes_exclude_rows_ingested_after_the_request(spark):
    rows = [
        make_row("A", 1, 11.0, at=9),
        make_row("A", 0, 10.0, at=8),
        make_row("A", 1, 11.5, at=10),
    ]
    versions_df = filter_valid_rows(
        landed(
            spark, [*rows, make_row("A", 2, 12.0, at=10), make_row("B", 0, 1.0, at=10)]
        )
    )
    requests_df = make_run_requests_df(spark, (["a", "A", None, "X"], 1), (None, 1))
    assert collect_sorted_rows(get_closes_as_of_request(requests_df, versions_df)) == [
        (0, "A", day(1), 11.0, 11.5),
        (0, "X", None, None, None),
        (1, "A", day(1), 11.0, 11.5),
        (1, "B", None, None, None),
    ]
