"""Hand-computed cases for gaps, stale prices, corporate actions, repairs, periods and signals."""

from pytest import approx

from barmart.operators import audits, coverage, repair, reshaping, sectors, signals
from barmart.operators.bars import ALL_FIELDS, build_daily_bars, filter_valid_rows
from barmart.operators.metrics import with_returns
from barmart.sources.schemas import CORPORATE_ACTIONS, SECURITY_CHANGES
from tests.building import (
    bars,
    collect_column_by_date,
    naive_timestamp,
    day,
    make_df,
    make_price_history,
    utc_timestamp,
    landed,
    master,
    make_returns_df,
    make_row,
    collect_sorted_rows,
)


def make_corporate_actions_df(spark, *actions):
    """Build corporate actions for ticker A from (kind, ex-date, amount), in announcement order."""
    rows = [
        (action_id, "a", kind, day(ex_date_offset), amount, utc_timestamp(action_id))
        for action_id, (kind, ex_date_offset, amount) in enumerate(actions)
    ]
    return make_df(spark, CORPORATE_ACTIONS, rows)


def test_calendar_gaps_span_weekends_and_can_be_open_ended(spark):
    rows = [make_row("A", offset, 1.0) for offset in (0, 3, 5, 8)] + [
        make_row("B", 10, 1.0),
        make_row("C", 12, 1.0),
    ]
    assert collect_sorted_rows(
        coverage.find_calendar_gaps(filter_valid_rows(landed(spark, rows)))
    ) == [
        ("A", day(1), day(2), 2, False),
        ("A", day(4), day(7), 2, False),
        ("A", day(9), day(10), 2, True),
    ]


def test_forward_fill_uses_weekend_bars_but_outputs_only_business_days(spark):
    filled_df = reshaping.fill_business_days(
        bars(spark, A=[None] * 3 + [1, None, 2, None, None, 3])
    )
    assert collect_sorted_rows(filled_df) == [
        ("A", day(3), 1.0, day(3), False),
        ("A", day(4), 1.0, day(3), True),
        ("A", day(7), 2.0, day(5), True),
        ("A", day(8), 3.0, day(8), False),
    ]


def test_five_equal_closes_are_stale_even_across_a_missing_day(spark):
    rows = make_price_history("A", [2.0] * 4 + [3.0, 3.0, None, 3.0, 3.0]) + [
        make_row("A", 9, 3.0, volume=0)
    ]
    stale_df = audits.find_stale_runs(build_daily_bars(landed(spark, rows), ALL_FIELDS))
    assert collect_sorted_rows(stale_df) == [("A", day(4), day(9), 5, 3.0, 4)]


def test_reverting_to_earlier_close_creates_new_revision(spark):
    rows = [
        make_row("A", 0, close, offset)
        for offset, close in enumerate([5.0, 5.0, None, 6.0, 5.0])
    ]
    assert collect_sorted_rows(
        audits.build_revision_history(landed(spark, rows)),
        "version_no",
        "close",
        "known_to",
    ) == [
        (1, 5.0, utc_timestamp(3)),
        (2, 6.0, utc_timestamp(4)),
        (3, 5.0, None),
    ]


def test_outlier_returns_are_classified_by_first_matching_cause(spark):
    bars_df = bars(spark, A=[10, 100, 11, None, 3, 3, 30])
    classified_df = audits.classify_outlier_returns(
        bars_df, make_corporate_actions_df(spark, *[("split", 3, None)] * 2)
    )
    assert collect_column_by_date(classified_df, "cause") == [
        "spike",
        "rebound",
        "split",
        "unexplained",
    ]


def test_adjustment_uses_only_latest_valid_actions_within_price_history(spark):
    actions_df = make_corporate_actions_df(
        spark,
        ("split", 2, 4.0),
        ("split", 2, 2.0),
        ("split", 2, 0.0),
        ("dividend", 4, 5.0),
        ("dividend", 0, 1.0),
        ("dividend", 1, 100.0),
        ("split", 5, 10.0),
    )
    adjusted_df = reshaping.adjust_for_actions(
        bars(spark, A=[100, 100, None, 50, 45]), actions_df
    )
    assert collect_column_by_date(adjusted_df, "adj_close") == approx([45.0] * 4)


def test_repair_excludes_spikes_and_adjusts_for_reported_and_unreported_splits(spark):
    bars_df = bars(spark, A=[120, 1200, 120, 40, 40, 10, 11, 11, 110])
    repaired_df = repair.repair_bars(
        bars_df,
        make_corporate_actions_df(spark, ("split", 3, 3.0), ("dividend", 4, 1.0)),
    )
    assert collect_column_by_date(repaired_df, "scale") == approx(
        [1 / 12, None, 1 / 12, 0.25, 0.25, 1, 1, 1, None]
    )
    assert collect_sorted_rows(
        repaired_df.dropna(subset="repair"), "trade_date", "repair"
    ) == [
        (day(1), "spike"),
        (day(5), "level_break"),
        (day(8), "unconfirmed"),
    ]


def test_repair_compares_each_close_to_last_non_spike_close(spark):
    bars_df = bars(
        spark,
        A=[100, 101, 1010, 102],
        B=[100, 1000, 101, 1010, 102, 103],
        C=[100, 101, 1050, 1060, 110, 111],
    )
    repaired_df = repair.repair_bars(bars_df, make_corporate_actions_df(spark))
    changed_df = repaired_df.filter("repair IS NOT NULL OR scale IS DISTINCT FROM 1")
    spikes = [("A", 2), ("B", 1), ("B", 3), ("C", 2), ("C", 3)]
    actual = collect_sorted_rows(changed_df, "ticker", "trade_date", "repair", "scale")
    assert actual == [(ticker, day(offset), "spike", None) for ticker, offset in spikes]


def test_rescaled_returns_stay_within_quality_gate_threshold(spark):
    boundary_closes = {f"T{n}": [4, 6, 9, 4.5, *[100 + n / 7] * 4] for n in range(40)}
    repaired_df = repair.repair_bars(
        bars(spark, **boundary_closes), make_corporate_actions_df(spark)
    )
    rescaled_df = with_returns(
        repaired_df.withColumn("close", repaired_df.close * repaired_df.scale)
    )
    assert rescaled_df.filter("close IS NULL OR abs(daily_return) > 0.5").isEmpty()
    assert repaired_df.filter("repair IS NOT NULL").count() == 40


def test_repaired_extract_preserves_traded_value(spark):
    bars_df = build_daily_bars(
        landed(spark, make_price_history("A", [40.0, 10.0, 10.0, 10.0, 10.0])),
        ALL_FIELDS,
    )
    extract_df = repair.to_extract(
        repair.repair_bars(bars_df, make_corporate_actions_df(spark))
    )
    assert collect_sorted_rows(extract_df, "date", "high", "volume")[0] == (
        naive_timestamp(0),
        10.0,
        400,
    )


def test_period_rollup_ignores_invalid_prices_and_volumes(spark):
    rows = [
        make_row("A", 0, 8.0, open=0.0, volume=-1),
        make_row("A", 6, 10.0, high=None),
        make_row("A", 7, 15.0),
    ]
    periods_df = reshaping.roll_up_periods(
        build_daily_bars(landed(spark, rows), ALL_FIELDS)
    )
    assert collect_sorted_rows(periods_df) == [
        ("A", "month", day(0), 10.0, 15.0, 8.0, 15.0, 200, 3, None),
        ("A", "week", day(0), 10.0, 8.0, 8.0, 10.0, 100, 2, None),
        ("A", "week", day(7), 15.0, 15.0, 15.0, 15.0, 100, 1, 0.5),
    ]


def test_sector_change_at_midnight_takes_effect_next_day(spark):
    changes_df = make_df(
        spark, SECURITY_CHANGES, [(1, "A", None, None, utc_timestamp(1))]
    )
    master_df = master(spark, ("A", None, "Energy"))
    enriched_df = sectors.with_point_in_time_sector(
        bars(spark, A=[1, 1, 1]), master_df, changes_df
    )
    assert collect_column_by_date(enriched_df, "sector") == [
        "Energy",
        "Energy",
        "Unknown",
    ]


def test_new_highs_and_lows_are_strict_extremes_within_lookback_window(spark):
    bars_df = bars(spark, A=[9, 5, 5, 9, 4, 4, 4, 6, None, None, None, 1])
    assert collect_sorted_rows(signals.find_new_highs_and_lows(bars_df, days=3)) == [
        ("A", day(4), "low", 4.0, 5.0, day(2)),
        ("A", day(7), "high", 6.0, 4.0, day(6)),
    ]


def test_drawdown_includes_initial_wealth_as_peak(spark):
    summary_df = signals.compute_risk_summary(
        make_returns_df(spark, {"A": [-0.5, 0.5, -0.5], "B": [0.25, 0.25]})
    )
    assert collect_sorted_rows(
        summary_df, "ticker", "tail_return", "max_drawdown", "sharpe"
    ) == [
        ("A", -0.5, 0.625, approx(-(21**0.5))),
        ("B", 0.25, 0.0, None),
    ]
