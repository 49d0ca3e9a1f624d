"""Tests that detectors find the faults and volatility regimes injected into synthetic prices."""

import numpy as np
import pytest

from barmart.models.faults import flag_bad_bars
from barmart.models.regimes import label_regimes
from barmart.operators.bars import ALL_FIELDS, build_daily_bars
from barmart.sources.schemas import CORPORATE_ACTIONS
from tests.building import (
    bars,
    collect_column_by_date,
    day,
    make_df,
    utc_timestamp,
    landed,
    make_row,
    collect_sorted_rows,
)


def generate_random_walk(volatility: np.ndarray, seed: int) -> np.ndarray:
    return 100 * np.cumprod(1 + np.random.default_rng(seed).normal(0, volatility))


def make_valid_rows(ticker: str, volatility: float) -> list:
    rng = np.random.default_rng(0)
    closes = generate_random_walk(np.full(300, volatility), seed=1)
    rows = []
    for offset, (prev_close, close) in enumerate(zip([100, *closes], closes)):
        open_price = prev_close * (1 + rng.normal(0, volatility / 4))
        range_factor = 1 + volatility * rng.uniform(0.2, 1)
        high_low = {
            "high": max(open_price, close) * range_factor,
            "low": min(open_price, close) / range_factor,
        }
        volume = int(rng.lognormal(12, 0.3))
        rows.append(
            make_row(ticker, offset, close, open=open_price, volume=volume, **high_low)
        )
    return rows


def scale_prices(bar, factor: float):
    return bar._replace(
        **{
            field: getattr(bar, field) * factor
            for field in ("open", "high", "low", "close")
        }
    )


def collect_faults(spark, rows, actions=()) -> list[tuple]:
    bars_df = build_daily_bars(landed(spark, rows), ALL_FIELDS)
    flagged_df = flag_bad_bars(bars_df, make_df(spark, CORPORATE_ACTIONS, actions))
    return collect_sorted_rows(flagged_df, "ticker", "trade_date", "fault")


@pytest.mark.parametrize("length", [1, 10])
def test_short_history_uses_baseline_from_other_tickers(spark, length):
    short_history = make_valid_rows("NEW", 0.01)[:length]
    short_history[-1] = short_history[-1]._replace(close=short_history[-1].high * 1.3)
    faults = collect_faults(
        spark,
        [
            *make_valid_rows("A", 0.01),
            *make_valid_rows("SOUND", 0.012)[:length],
            *short_history,
        ],
    )
    assert faults == [("NEW", day(length - 1), "close_outside_range")]


def test_flags_each_fault_type_without_false_positives(spark):
    rows = make_valid_rows("A", 0.01)
    rows[40] = scale_prices(rows[40], 1.2)
    rows[80] = rows[80]._replace(close=rows[80].high * 1.03)
    rows[120] = rows[120]._replace(high=rows[120].high * 10)
    rows[160] = rows[160]._replace(volume=rows[160].volume * 1_000)
    rows[201:205] = [
        make_row("A", offset, rows[200].close, volume=150_000)
        for offset in range(201, 205)
    ]
    rows[250:] = [scale_prices(bar, 2 / 3) for bar in rows[250:]]
    assert collect_faults(spark, rows) == [
        ("A", day(40), "spike"),
        ("A", day(80), "close_outside_range"),
        ("A", day(120), "wide_range"),
        ("A", day(160), "odd_volume"),
        *(("A", day(offset), "stuck_price") for offset in range(201, 205)),
        ("A", day(250), "level_shift"),
    ]


def test_spike_threshold_scales_with_ticker_volatility(spark):
    rows = make_valid_rows("CALM", 0.01) + make_valid_rows("WILD", 0.06)
    rows[40], rows[340] = scale_prices(rows[40], 1.15), scale_prices(rows[340], 1.15)
    assert collect_faults(spark, rows) == [("CALM", day(40), "spike")]


def test_reported_split_is_not_flagged(spark):
    rows = make_valid_rows("A", 0.01)
    rows[250:] = [scale_prices(bar, 2 / 3) for bar in rows[250:]]
    assert (
        collect_faults(
            spark, rows, [(1, "a", "split", day(250), 1.5, utc_timestamp(0))]
        )
        == []
    )


def test_distinguishes_turbulent_and_calm_regimes(spark):
    is_turbulent = np.repeat([False, True, False, True, False], [150, 80, 200, 60, 110])
    regimes_df = label_regimes(
        bars(spark, A=generate_random_walk(np.where(is_turbulent, 0.03, 0.01), seed=2))
    )
    actual = regimes_df.toPandas().sort_values("trade_date")
    assert ((actual["regime"] == "turbulent") == is_turbulent).mean() > 0.95
    daily_vol = actual.groupby("regime")["regime_vol"].max() / np.sqrt(252)
    assert daily_vol.to_dict() == pytest.approx(
        {"calm": 0.01, "turbulent": 0.03}, rel=0.15
    )


@pytest.mark.parametrize(
    "closes",
    [generate_random_walk(np.full(500, 0.02), seed=3), [5.0] * 40, [5.0]],
    ids=["even", "flat", "one"],
)
def test_defaults_to_calm_without_evidence_of_two_regimes(spark, closes):
    assert collect_column_by_date(label_regimes(bars(spark, A=closes)), "regime") == [
        "calm"
    ] * len(closes)
