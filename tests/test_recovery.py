"""Tests for replaying the quality gate over history and republishing from repaired bars."""

import pytest
from pytest import approx

from barmart.operators.replay import replay_gate
from barmart.plans import recovery, refresh
from barmart.sources.schemas import CORPORATE_ACTIONS
from tests.building import (
    collect_column_by_date,
    day,
    make_df,
    make_price_history,
    utc_timestamp,
    landed,
    master,
    make_row,
    collect_sorted_rows,
)
from tests.stopping import Stop, stop_at_commit


def test_late_bars_and_corrections_introduce_and_resolve_violations(spark):
    rows = [
        make_row("A", 0, None, at=1),
        make_row("A", 0, 10.0, at=2),
        make_row("A", 2, 19.0, at=3),
        make_row("A", 1, 14.0, at=4),
        make_row("A", 1, 140.0, at=5),
        make_row("A", 1, 1.0, at=6.1),
        make_row("A", 1, 14.0, at=6.2),
        make_row("a", 1, 14.5, at=8),
    ]
    assert collect_sorted_rows(replay_gate(landed(spark, rows + rows[:3]))) == [
        (day(1), 0, 0, 0, 0, True),
        (day(2), 1, 0, 0, 0, True),
        (day(3), 2, 0, 1, 1, False),
        (day(4), 3, 0, 0, 0, True),
        (day(5), 3, 0, 2, 1, False),
        (day(6), 3, 0, 0, 0, True),
        (day(8), 4, 1, 0, 1, False),
    ]


def test_interrupted_repair_can_be_rerun_without_modifying_landing_table(
    spark, warehouse
):
    closes = [80.0, 800.0, 80.0, 40.0, 10.0, 10.0, 10.0, 11.0]
    refresh.load_full(warehouse, landed(spark, make_price_history("A", closes)))
    actions = [
        (n, "a", "split", day(offset), 2.0, utc_timestamp(0))
        for n, offset in enumerate([3, 99])
    ]
    inputs = make_df(spark, CORPORATE_ACTIONS, actions), master(spark)
    with pytest.raises(Stop), stop_at_commit(3):
        recovery.run_repaired(warehouse, *inputs)
    recovery.run_repaired(warehouse, *inputs)

    assert warehouse.landing.version() == 1
    assert collect_column_by_date(warehouse.exports["fact"].read(), "close") == approx(
        [10.0] * 6 + [11.0]
    )
    assert collect_column_by_date(warehouse.staging.read(), "high") == approx(
        [10.0] * 6 + [11.0]
    )
    withheld_df = warehouse.table(recovery.WITHHELD_BARS).read()
    assert collect_sorted_rows(withheld_df, "trade_date", "close", "repair") == [
        (day(1), 800.0, "spike")
    ]
    assert collect_sorted_rows(warehouse.table(recovery.LEVEL_CHANGES).read()) == [
        ("A", day(3), "split", 0.5),
        ("A", day(4), "level_break", 0.25),
    ]
