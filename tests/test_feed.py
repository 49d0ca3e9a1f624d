import json

import pytest

from barmart.plans import intake, live_feed
from barmart.sources.feed import compute_call_stats, parse_responses
from barmart.sources.schemas import FEED_RESPONSES, LANDING
from tests.building import (
    naive_timestamp,
    make_df,
    utc_timestamp,
    master,
    collect_sorted_rows,
)
from tests.stopping import Stop, stop_at_commit

RESPONSE_PAYLOAD = {
    "symbol": "IGNORED",
    "dates": ["2024-01-01", "2024-01-02"],
    "open": [1, None],
    "high": [2.5, 2.5],
    "low": [0.5, 0.5],
    "close": [2.0, -1.0],
    "volume": [2**40, None],
}


def make_response_body(**overrides) -> str:
    return json.dumps(RESPONSE_PAYLOAD | overrides)


def responses(spark, status_body_pairs):
    rows = [
        (response_id, "abc", utc_timestamp(3), *pair)
        for response_id, pair in enumerate(status_body_pairs)
    ]
    return make_df(spark, FEED_RESPONSES, rows)


def test_response_arrays_explode_into_unmodified_landing_rows(spark, warehouse):
    empty_arrays_body = json.dumps(dict.fromkeys(RESPONSE_PAYLOAD, []))
    bars_df = intake.ingest_feed(
        warehouse,
        responses(spark, [(200, make_response_body()), (200, empty_arrays_body)]),
    )
    assert collect_sorted_rows(bars_df) == [
        (0, 0, "abc", naive_timestamp(0), 1.0, 2.5, 0.5, 2.0, 2**40, utc_timestamp(3)),
        (0, 1, "abc", naive_timestamp(1), None, 2.5, 0.5, -1.0, None, utc_timestamp(3)),
    ]
    assert warehouse.table(intake.FEED_BARS).read().schema == LANDING
    assert warehouse.table(intake.FEED_QUARANTINE).read().isEmpty()


def test_invalid_response_is_fully_quarantined_with_reason(spark, warehouse):
    # These invalid responses are synthetic test data.
    invalid_cases = [
        (None, None, "no_answer"),
        (503, make_response_body(), "http_error"),
        (200, None, "empty_body"),
        (200, " ", "empty_body"),
        (200, "<html>Busy</html>", "malformed_body"),
        (200, make_response_body()[:-9], "malformed_body"),
        (200, make_response_body() + "}", "malformed_body"),
        (200, make_response_body() + make_response_body(), "malformed_body"),
        (200, make_response_body() + ',"x":1', "malformed_body"),
        (200, make_response_body() + ',"complete":true}<html>', "malformed_body"),
        (200, 'null,"answer":' + make_response_body(), "malformed_body"),
        (200, make_response_body() + ',{"seal":"guess"}]', "malformed_body"),
        (200, f"{make_response_body()},{make_response_body()}", "malformed_body"),
        (200, f"[{make_response_body()}]", "malformed_body"),
        (200, make_response_body().replace('"', "'"), "malformed_body"),
        (200, make_response_body(close=[2.0, "n/a"]), "malformed_body"),
        (200, make_response_body(close=[2.0, "NaN"]), "malformed_body"),
        (200, make_response_body(close=2.0), "malformed_body"),
        (200, make_response_body(volume=[1, 1.5]), "malformed_body"),
        (200, make_response_body(volume=[1, 2**63]), "malformed_body"),
        (200, make_response_body(volume=[1, "7"]), "malformed_body"),
        (200, make_response_body(volume=[1, True]), "malformed_body"),
        (200, make_response_body(volume=[1, 1e-30]), "malformed_body"),
        (200, make_response_body(low=None), "missing_array"),
        (200, "{}", "missing_array"),
        (200, make_response_body(high=[2.5]), "uneven_arrays"),
        (200, make_response_body(dates=["2024-01-01", "2023-02-29"]), "bad_date"),
        (200, make_response_body(dates=["2024-01-01", "2024-01-02T10:00"]), "bad_date"),
        (200, make_response_body(dates=["2024-01-01", None]), "bad_date"),
    ]
    status_body_pairs = [(status, body) for status, body, _ in invalid_cases]
    bars_df = intake.ingest_feed(
        warehouse, responses(spark, [*status_body_pairs, (200, make_response_body())])
    )
    assert collect_sorted_rows(bars_df, "response_id") == [(len(invalid_cases),)] * 2
    quarantine_df = warehouse.table(intake.FEED_QUARANTINE).read()
    assert [row[3:] for row in collect_sorted_rows(quarantine_df)] == invalid_cases


def test_only_failures_after_last_success_are_unrecovered(spark):
    calls = [("a", 503), ("A", 200), ("A", None), ("B", 503)]
    rows = [
        (n, ticker, utc_timestamp(n), status, make_response_body())
        for n, (ticker, status) in enumerate(calls)
    ]
    stats_df = compute_call_stats(parse_responses(make_df(spark, FEED_RESPONSES, rows)))
    assert collect_sorted_rows(stats_df) == [
        ("A", 3, 2, 1, utc_timestamp(1)),
        ("B", 1, 1, 1, None),
    ]


def test_integer_volume_accepts_decimal_and_scientific_notation(spark, warehouse):
    body = make_response_body(volume="VOLUMES").replace('"VOLUMES"', "[100.0, 1e2]")
    status_body_pairs = [(200, body), (200, make_response_body(volume=[2**63 - 1, -5]))]
    bars_df = intake.ingest_feed(warehouse, responses(spark, status_body_pairs))
    assert collect_sorted_rows(bars_df, "volume") == [
        (-5,),
        (100,),
        (100,),
        (2**63 - 1,),
    ]


def test_quarantine_accumulates_across_batches_without_duplicates(spark, warehouse):
    invalid_df = responses(spark, [(503, None), (200, "{}")])
    for batch_df in (
        invalid_df.filter("response_id = 0"),
        invalid_df.filter("response_id = 1"),
        invalid_df,
    ):
        intake.ingest_feed(warehouse, batch_df)
    assert collect_sorted_rows(
        warehouse.table(intake.FEED_QUARANTINE).read(), "response_id"
    ) == [(0,), (1,)]


def test_feed_run_interrupted_between_days_resumes_without_loss_or_duplicates(
    spark, warehouse
):
    first_body = make_response_body(close=[2.0, 2.1])
    second_body = make_response_body(
        close=[9.0, 2.2], dates=["2024-01-02", "2024-01-03"]
    )
    calls = [
        ("a", 3.1, first_body),
        ("A", 3.2, first_body),
        ("B", 3.3, first_body),
        ("A", 4.1, None),
    ]
    calls += [("A", 4.2, second_body), ("B", 4.3, None), ("C", 4.4, None)]
    rows = [
        (n, ticker, utc_timestamp(offset), 200, body)
        for n, (ticker, offset, body) in enumerate(calls)
    ]
    inputs = make_df(spark, FEED_RESPONSES, rows), master(spark)
    with pytest.raises(Stop), stop_at_commit(5):
        live_feed.run_from_feed(warehouse, *inputs)
    assert warehouse.landing.read().count() == 6

    for _ in range(2):
        live_feed.run_from_feed(warehouse, *inputs)
        assert warehouse.landing.read().count() == 7
        assert warehouse.table(intake.FEED_QUARANTINE).read().count() == 3
    retries_df = warehouse.table(live_feed.RETRY_LIST).read()
    assert collect_sorted_rows(retries_df) == [
        ("B", "failing", 1),
        ("C", "unserved", 1),
    ]
    exported_df = warehouse.exports["fact"].read().filter("ticker = 'A'")
    assert collect_sorted_rows(exported_df, "close") == [(2.0,), (2.1,), (2.2,)]
