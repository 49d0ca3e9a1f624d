from barmart.operators import securities
from barmart.sources.schemas import SECURITY_CHANGES
from tests.building import day, make_df, utc_timestamp, master, collect_sorted_rows


def tickers(spark, *symbols):
    return make_df(spark, "ticker string", zip(symbols))


def test_dimension_includes_only_priced_tickers(spark):
    master_df = master(
        spark,
        ("A", "Alpha", "Energy"),
        ("B", None, None),
        ("c", "Lower case", "Energy"),
        ("D", "Never priced", "Energy"),
    )
    assert collect_sorted_rows(
        securities.build_dimension(tickers(spark, "C", "A", "B", "A"), master_df)
    ) == [
        (1, "A", "Alpha", "Energy"),
        (2, "B", "B", "Unknown"),
        (3, "C", "C", "Unknown"),
    ]


def test_security_ids_are_assigned_in_code_point_order(spark):
    sorted_tickers = ["", " A", "A", "A ", "Z", "É", "Ｚ", "\U0001d400"]
    ids_df = securities.assign_security_ids(tickers(spark, *reversed(sorted_tickers)))
    assert collect_sorted_rows(ids_df, "security_id", "ticker") == list(
        enumerate(sorted_tickers, 1)
    )


def test_upsert_preserves_ids_and_applies_latest_change(spark):
    master_df = master(spark, ("B", "Beta", "Energy"), ("C", "Gamma", None))
    change_rows = [
        (3, "B", "Back-dated", "Energy", utc_timestamp(1)),
        (1, "B", "Outranked", "Energy", utc_timestamp(2)),
        (2, "B", None, "Utilities", utc_timestamp(2)),
        (4, "C", "Gamma", "Unknown", utc_timestamp(2)),
        (5, "X", "Never priced", None, utc_timestamp(2)),
    ]
    dimension_df = securities.build_dimension(tickers(spark, "B", "C"), master_df)
    changes_df = make_df(spark, SECURITY_CHANGES, change_rows)
    merged_df = securities.upsert_dimension(
        dimension_df, tickers(spark, "C", "A"), master_df, changes_df
    )
    assert collect_sorted_rows(merged_df) == [
        (1, "B", "B", "Utilities", "updated"),
        (2, "C", "Gamma", "Unknown", "kept"),
        (3, "A", "A", "Unknown", "inserted"),
    ]


def test_security_history_skips_no_op_changes(spark):
    change_rows = [
        (1, "A", "A", "Energy", utc_timestamp(1)),
        (2, "A", "Outranked", None, utc_timestamp(2)),
        (3, "A", "Alpha", None, utc_timestamp(2)),
        (4, "A", None, "Energy", utc_timestamp(3)),
    ]
    master_df = master(spark, ("A", None, "Energy"))
    changes_df = make_df(spark, SECURITY_CHANGES, change_rows)
    assert collect_sorted_rows(
        securities.build_security_history(master_df, changes_df)
    ) == [
        ("A", 1, "A", "Energy", None, utc_timestamp(2), False),
        ("A", 2, "Alpha", "Unknown", utc_timestamp(2), utc_timestamp(3), False),
        ("A", 3, "A", "Energy", utc_timestamp(3), None, True),
    ]


def test_coverage_gaps_report_near_matches(spark):
    prices_df = make_df(
        spark, "ticker string, trade_date date", [(t, day(0)) for t in ("A ", "B", "C")]
    )
    master_df = master(
        spark, ("a", "Alpha", "Energy"), ("B", "Beta", None), ("C", "Gamma", "Energy")
    )
    assert collect_sorted_rows(securities.find_coverage_gaps(prices_df, master_df)) == [
        ("A ", "not_in_master", 1, day(0), "a"),
        ("B", "incomplete", 1, day(0), None),
        ("a", "never_priced", 0, None, "A "),
    ]
