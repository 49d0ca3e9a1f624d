import pytest

from barmart.operators.bars import build_daily_bars
from barmart.operators.corrections import get_lookback_history, compute_metric_rows
from barmart.plans import intake, refresh, upserts
from barmart.sources.inputs import read_input
from barmart.sources.schemas import LANDING, SECURITY_CHANGES
from tests.building import (
    bars,
    day,
    make_df,
    make_price_history,
    utc_timestamp,
    landed,
    master,
    make_row,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows
from tests.stopping import Stop, stop_at_commit


def test_corrections_are_applied_per_batch_exactly_once(spark, warehouse):
    upserts.rebuild_bars(
        warehouse, landed(spark, make_price_history("A", [10.0, 11.0, 12.0], at=4))
    )
    first_batch = [
        make_row("a", 0, 10.5, at=5),
        make_row("A", 1, None, at=5),
        make_row("A", 40, 13.0, at=5),
    ]
    batches_df = landed(
        spark,
        [*first_batch, make_row("A", 40, 13.5, at=6), make_row("A", 2, 12.0, at=6)],
    )

    with pytest.raises(Stop), stop_at_commit(1):
        upserts.upsert_bars(warehouse, batches_df)
    after_first_batch_df = upserts.corrected_bars_table(warehouse).read()
    assert collect_sorted_rows(after_first_batch_df, "close") == [
        (10.5,),
        (11.0,),
        (12.0,),
        (13.0,),
    ]

    assert collect_sorted_rows(
        upserts.upsert_bars(warehouse, batches_df), "trade_date", "close", "outcome"
    ) == [
        (day(0), 10.5, "updated"),
        (day(1), 11.0, "kept"),
        (day(2), 12.0, "updated"),
        (day(40), 13.5, "inserted"),
    ]


def test_large_backlog_commits_once_per_batch(spark, warehouse):
    upserts.rebuild_bars(warehouse, landed(spark, [make_row("A", 0, 1.0, at=1)]))
    backlog_df = landed(
        spark,
        [
            make_row("A", 0, float(ingest_offset), at=ingest_offset)
            for ingest_offset in range(2, 27)
        ],
    )
    assert collect_sorted_rows(upserts.upsert_bars(warehouse, backlog_df), "close") == [
        (26.0,)
    ]
    assert upserts.corrected_bars_table(warehouse).table.version() == 1 + 25


def test_historical_correction_writes_only_affected_rows_until_compaction(
    spark, warehouse
):
    initial_rows = [
        bar for ticker in "ABC" for bar in make_price_history(ticker, [10.0] * 100)
    ]
    refresh.load_full(warehouse, landed(spark, initial_rows))
    upserts.apply_corrections(
        warehouse, landed(spark, [make_row("B", 3, 11.0, at=200)])
    )
    tables = upserts.corrected_bars_table(warehouse), upserts.bar_metrics_table(
        warehouse
    )
    revised_rows = [
        collect_sorted_rows(t.table.read().filter("revision > 0"), "ticker")
        for t in tables
    ]
    assert revised_rows == [[("B",)], [("B",)] * 50]
    assert warehouse.unused_folders() == []

    rows_before_compaction = [collect_sorted_rows(table.read()) for table in tables]
    upserts.compact_corrections(warehouse)
    assert [
        collect_sorted_rows(table.read()) for table in tables
    ] == rows_before_compaction
    assert (
        [table.table.read().count() for table in tables]
        == [300, 300]
        == list(map(len, rows_before_compaction))
    )
    superseded_folders = tables[0].table.unused_folders()
    assert sorted("part=2024-01-01" in path for path in superseded_folders) == [
        False,
        True,
    ]


def test_correction_recomputes_metrics_for_corrected_row_and_next_49(spark, warehouse):
    closes = [100.0 + day_offset % 7 for day_offset in range(150)]
    upserts.rebuild_metrics(warehouse, landed(spark, make_price_history("A", closes)))
    batch = [make_row("A", 10, closes[10], at=200), make_row("A", 70, 90.0, at=200)]
    recomputed_df = upserts.refresh_metrics(warehouse, landed(spark, batch))
    assert collect_sorted_rows(recomputed_df, "trade_date") == [
        (day(day_offset),) for day_offset in range(70, 120)
    ]


def test_lookback_reads_old_bars_only_for_trading_halts_or_historical_corrections(
    spark,
):
    regular_tickers = [f"T{i}" for i in range(20)]
    stored_df = bars(
        spark,
        HALTED=[1.0] * 100,
        **dict.fromkeys([*regular_tickers, "OLD", "IDLE"], [1.0] * 400),
    )
    batch = [
        make_row("OLD", 9, 2.0),
        *(make_row(ticker, 400, 2.0) for ticker in [*regular_tickers, "HALTED", "NEW"]),
    ]
    lookback_counts_df = (
        get_lookback_history(stored_df, build_daily_bars(landed(spark, batch)))
        .groupBy("ticker")
        .count()
    )
    assert dict(collect_sorted_rows(lookback_counts_df)) == {
        "HALTED": 100,
        "OLD": 400,
    } | dict.fromkeys(regular_tickers, 98)


def test_metrics_refresh_is_idempotent_and_matches_full_rebuild(
    spark, warehouse, messy_dir
):
    raw_df, nightly_df = (
        read_input(spark, messy_dir, name)
        for name in ("raw_prices", "nightly_extracts")
    )
    upserts.rebuild_metrics(warehouse, raw_df)
    upserts.refresh_metrics(warehouse, nightly_df)
    assert upserts.refresh_metrics(warehouse, nightly_df).isEmpty()
    rebuilt_df = compute_metric_rows(build_daily_bars(raw_df.union(nightly_df)))
    assert_same_rows(upserts.bar_metrics_table(warehouse).read(), rebuilt_df)


def test_security_ids_are_stable_across_updates_and_runs(spark, warehouse):
    master_df = master(spark, ("B", "Beta", "Energy"))
    refresh.load_full(warehouse, landed(spark, [make_row("B", 0, 1.0)]))
    refresh.build_models(warehouse, master_df)
    changes_df = make_df(
        spark, SECURITY_CHANGES, [(1, "B", "Beta", "Utilities", utc_timestamp(1))]
    )
    for _ in range(2):
        upserts.update_dimension(
            warehouse, landed(spark, [make_row("a", 1, 1.0)]), master_df, changes_df
        )
        refresh.run(warehouse, landed(spark, [make_row("A", 1, 1.0)]), master_df)
        dimension_rows = collect_sorted_rows(
            warehouse.table(upserts.STABLE_DIMENSION).read()
        )
        assert dimension_rows == [
            (1, "B", "Beta", "Utilities"),
            (2, "A", "A", "Unknown"),
        ]


def test_validation_stores_every_row_exactly_once(spark, warehouse, messy_dir):
    raw_df = read_input(spark, messy_dir, "raw_prices")
    intake.validate_rows(warehouse, raw_df)
    validated_df = intake.validate_rows(warehouse, raw_df)
    assert_same_rows(validated_df.select(LANDING.names), raw_df)
    assert validated_df.filter("(status = 'passed') <> (verdict = 'ok')").isEmpty()


def test_compaction_writes_each_month_once(spark, warehouse):
    raw_df = landed(
        spark,
        [make_row("A", 0, 1.0), make_row("A", 0, 2.0, at=2), make_row("A", 31, 3.0)],
    )
    intake.compact_landing(warehouse, raw_df)
    compacted_df = intake.compact_landing(warehouse, raw_df)
    assert collect_sorted_rows(compacted_df, "month_start", "close") == [
        (day(0), 2.0),
        (day(31), 3.0),
    ]
    partitions = [
        name for name in warehouse.folder.names(intake.COMPACTED) if "=" in name
    ]
    assert partitions == ["month_start=2024-01-01", "month_start=2024-02-01"]
