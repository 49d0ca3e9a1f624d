from barmart.operators.bars import compact, build_daily_bars, stage_bars
from barmart.sources.inputs import read_input
from tests.building import INF, NAN, day, landed, make_row, collect_sorted_rows
from tests.comparing import assert_same_rows


def collect_staged_rows(spark, rows, *columns):
    return collect_sorted_rows(stage_bars(landed(spark, rows)), *columns)


def test_only_finite_positive_closes_are_staged(spark):
    closes = [None, NAN, INF, -INF, 0.0, -1.0, 0.01]
    assert collect_staged_rows(
        spark,
        [make_row("A", offset, close) for offset, close in enumerate(closes)],
        "close",
    ) == [(0.01,)]


def test_staging_keeps_latest_ingested_version_regardless_of_bar_time(spark):
    rows = [make_row("A", 0.7, 12.0, at=1), make_row("A", 0.2, 10.0, at=2)]
    assert collect_staged_rows(spark, rows, "trade_date", "close") == [(day(0), 10.0)]


def test_staging_falls_back_to_older_version_when_latest_is_invalid(spark):
    assert collect_staged_rows(
        spark, [make_row("A", 0, 10.0, at=1), make_row("A", 0, None, at=2)], "close"
    ) == [(10.0,)]


def test_ingestion_time_ties_are_broken_by_close_then_volume_then_open(spark):
    rows = [
        make_row("CLOSE", 0, 10.0, volume=9),
        make_row("CLOSE", 0, 11.0, volume=1),
        make_row("VOLUME", 0, 10.0, volume=None),
        make_row("VOLUME", 0, 10.0, volume=-5),
        make_row("OPEN", 0, 10.0, open=NAN),
        make_row("OPEN", 0, 10.0, open=1.0),
    ]
    assert collect_staged_rows(spark, rows, "ticker", "close", "volume", "open") == [
        ("CLOSE", 11.0, 1, 11.0),
        ("OPEN", 10.0, 100, 1.0),
        ("VOLUME", 10.0, -5, 10.0),
    ]


def test_nan_prices_are_staged_as_null(spark):
    assert collect_staged_rows(
        spark, [make_row("A", 0, 1.0, high=NAN)], "high", "low"
    ) == [(None, 1.0)]


def test_tickers_are_uppercased_with_full_unicode_mapping_and_not_trimmed(spark):
    rows = [make_row(" straße ", 0, 1.0), make_row("écu", 0, 1.0)]
    assert collect_staged_rows(spark, rows, "ticker") == [(" STRASSE ",), ("ÉCU",)]


def test_ticker_case_variants_are_deduplicated_in_daily_bars_but_not_in_staging(spark):
    rows = [make_row("abc", 0, 10.0, at=2), make_row("ABC", 0, 11.0, at=1)]
    assert collect_staged_rows(spark, rows, "ticker", "close") == [
        ("ABC", 10.0),
        ("ABC", 11.0),
    ]
    assert collect_sorted_rows(
        build_daily_bars(landed(spark, rows)), "ticker", "close"
    ) == [("ABC", 10.0)]


def test_compaction_keeps_one_unchanged_row_per_day_even_if_all_are_invalid(spark):
    expected_rows = [make_row("a", 0.5, 10.0, at=1), make_row("a", 1, -1.0, at=3)]
    dropped_rows = [
        expected_rows[0],
        make_row("a", 0, None, at=2),
        make_row("a", 1, 0.0, at=2),
    ]
    assert (
        collect_sorted_rows(compact(landed(spark, expected_rows + dropped_rows)))
        == expected_rows
    )


def test_compaction_preserves_staging_output_and_is_idempotent(spark, messy_dir):
    raw_df = read_input(spark, messy_dir, "raw_prices")
    assert_same_rows(stage_bars(compact(raw_df)), stage_bars(raw_df))
    assert_same_rows(compact(compact(raw_df)), compact(raw_df))


def test_staging_is_invariant_to_duplicates_and_row_order(spark, messy_dir):
    raw_df = read_input(spark, messy_dir, "raw_prices")
    assert_same_rows(
        stage_bars(raw_df.union(raw_df).repartition(7)), stage_bars(raw_df)
    )
