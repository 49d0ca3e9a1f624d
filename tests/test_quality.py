import pytest

from barmart.errors import QualityError
from barmart.operators import quality
from tests.building import (
    INF,
    NAN,
    day,
    make_df,
    landed,
    master,
    make_row,
    collect_sorted_rows,
)

FACT_SCHEMA = "ticker string, trade_date date, close double, daily_return double"
VALID_FACT_ROWS = [
    ("A", day(0), 8.0, None),
    ("A", day(1), 12.0, 0.5),
    ("A", day(2), 6.0, -0.5),
]


def run_mart_checks(spark, extra_rows=(), tickers=("A",)):
    fact_df = make_df(spark, FACT_SCHEMA, [*VALID_FACT_ROWS, *extra_rows])
    return quality.check_marts(fact_df, make_df(spark, "ticker string", zip(tickers)))


def test_valid_marts_pass_all_checks_in_order(spark):
    assert run_mart_checks(spark).collect() == [
        (name, True, 0) for name in quality.CHECKS
    ]
    quality.enforce_quality_gate(run_mart_checks(spark))


@pytest.mark.parametrize(
    ("planted", "securities", "check"),
    [
        ([("Z", day(0), None, None)], ["A"], "no_null_close"),
        ([("Z", day(0), 0.0, None)], ["A"], "positive_close"),
        ([VALID_FACT_ROWS[0]] * 3, ["A"], "no_duplicate_grain"),
        ([(None, None, 1.0, None)] * 2, ["A"], "no_duplicate_grain"),
        ([("Z", day(0), 1.0, -0.5001)], ["A"], "returns_in_sane_range"),
        ([("Z", day(0), 1.0, NAN)], ["A"], "returns_in_sane_range"),
        ([], ["A", "Z"], "every_security_has_rows"),
        ([(None, day(0), 1.0, None)], ["A", None], "every_security_has_rows"),
    ],
)
def test_each_violation_fails_only_its_corresponding_check(
    spark, planted, securities, check
):
    assert collect_sorted_rows(
        run_mart_checks(spark, planted, securities).filter("NOT passed")
    ) == [(check, False, 1)]


def test_quality_gate_reports_all_failed_checks_with_counts(spark):
    invalid_rows = [("Z", day(0), None, 0.9), ("Z", day(1), None, None)]
    with pytest.raises(
        QualityError, match=r"no_null_close \(2.*sane_range \(1"
    ) as exc_info:
        quality.enforce_quality_gate(run_mart_checks(spark, invalid_rows))
    assert exc_info.value.failures == {"no_null_close": 2, "returns_in_sane_range": 1}


def test_landing_checks_detect_violations_masked_by_staging(spark):
    rows = [
        make_row("a", 0, 10.0),
        make_row("A", 0, NAN),
        make_row("A", 1, -1.0),
        make_row("A", 2, 16.0),
    ]
    master_df = master(spark, ("A", None, None), ("a", None, None))
    report_df = quality.check_landing(landed(spark, rows), master_df)
    assert report_df.collect() == [(name, False, 1) for name in quality.CHECKS]


def test_same_trade_date_can_violate_multiple_checks(spark):
    fact_df = make_df(spark, FACT_SCHEMA, [*VALID_FACT_ROWS, ("A", day(2), 60.0, 9.0)])
    assert collect_sorted_rows(quality.find_violations(fact_df)) == [
        ("no_duplicate_grain", "A", day(2), 2, 6.0, 60.0),
        ("returns_in_sane_range", "A", day(2), 1, 60.0, 60.0),
    ]


def test_verdict_uses_first_matching_rule(spark):
    cases = {
        "missing_close": make_row(" A", 5, -INF),
        "nonpositive_close": make_row(" A", 5, 0.0),
        "bad_ticker": make_row("A ", 5, 1.0),
        "weekend": make_row("A", 5, 1.0, open=None),
        "bad_price": make_row("A", 0, 1.0, high=NAN, low=2.0),
        "bad_range": make_row("A", 0, 1.0, low=2.0, volume=None),
        "bad_volume": make_row("A", 0, 1.0, volume=-1),
        "ok": make_row("A\t", 0, 1.0, volume=0),
    }
    validated_df = quality.with_verdict(landed(spark, cases.values()))
    assert [row.verdict for row in validated_df.collect()] == list(cases)
