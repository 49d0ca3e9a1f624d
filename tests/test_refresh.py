"""Tests for the warehouse refresh and weekday job: reruns, interruptions and quality failures."""

import pytest

from barmart.errors import BadRequestError, QualityError, DuplicateBarError
from barmart.plans import refresh, schedule
from tests.building import (
    naive_timestamp,
    make_price_history,
    landed,
    master,
    make_row,
    collect_sorted_rows,
)
from tests.stopping import Stop, stop_at_commit

VALID_ROWS = make_price_history(
    "A", [10.0, 11.0, 10.0, 12.0], at=4
) + make_price_history("b", [20.0, 21.0, 20.0, 20.5], at=4)
NIGHTLY_ROWS = [
    make_row("A", 3, 99.0, at=5),
    make_row("A", 4, 12.5, at=5),
    make_row("b", 4, 21.0, at=5),
]
SUSPECT_ROWS = [
    *VALID_ROWS,
    make_row("B", 3, 20.6),
    make_row("A", 4, 120.0),
    make_row("C", 4, 1.0),
]


@pytest.fixture
def listed(spark):
    return master(spark, ("A", "Alpha", "Energy"))


@pytest.fixture
def input_paths(spark, listed, tmp_path) -> tuple[str, str]:
    paths = str(tmp_path / "extract"), str(tmp_path / "master")
    landed(spark, VALID_ROWS).write.parquet(paths[0])
    listed.write.parquet(paths[1])
    return paths


def collect_outputs(warehouse) -> dict[str, list]:
    outputs = warehouse.tables | {
        f"export_{name}": export for name, export in warehouse.exports.items()
    }
    return {
        name: collect_sorted_rows(output.read()) for name, output in outputs.items()
    }


def test_full_refresh_populates_all_layers_and_is_idempotent(spark, warehouse, listed):
    refresh.run(
        warehouse, landed(spark, VALID_ROWS + VALID_ROWS[:1]), listed, full_refresh=True
    )
    first_outputs = collect_outputs(warehouse)
    assert [len(first_outputs[name]) for name in warehouse.tables] == [9, 8, 2, 8, 2]
    assert first_outputs["dimension"] == [
        (1, "A", "Alpha", "Energy"),
        (2, "B", "B", "Unknown"),
    ]
    assert sum(beta for _, beta, _, _ in first_outputs["factor"]) == pytest.approx(
        2, abs=1e-3
    )
    assert all(
        first_outputs[f"export_{name}"] == first_outputs[name]
        for name in warehouse.exports
    )

    refresh.run(
        warehouse, landed(spark, VALID_ROWS + VALID_ROWS[:1]), listed, full_refresh=True
    )
    assert collect_outputs(warehouse) == first_outputs


def test_interrupted_nightly_run_resumes_without_loss_or_duplicates(
    spark, warehouse, listed
):
    refresh.load_incremental(warehouse, landed(spark, VALID_ROWS))
    for commits_before_failure in (0, 1):
        with pytest.raises(Stop), stop_at_commit(commits_before_failure):
            refresh.run(warehouse, landed(spark, NIGHTLY_ROWS), listed)
    refresh.run(warehouse, landed(spark, NIGHTLY_ROWS), listed)
    assert collect_sorted_rows(warehouse.landing.read()) == sorted(
        VALID_ROWS + NIGHTLY_ROWS[1:]
    )
    assert warehouse.exports["fact"].read().count() == 10


def test_quality_gate_failure_leaves_factor_table_and_exports_unchanged(
    spark, warehouse, listed
):
    refresh.run(warehouse, landed(spark, VALID_ROWS), listed, full_refresh=True)
    published_outputs = collect_outputs(warehouse)
    with pytest.raises(QualityError) as exc_info:
        refresh.run(warehouse, landed(spark, SUSPECT_ROWS), listed, full_refresh=True)
    assert exc_info.value.failures == {
        "no_duplicate_grain": 1,
        "returns_in_sane_range": 1,
    }
    changed_tables = [
        name
        for name, rows in collect_outputs(warehouse).items()
        if rows != published_outputs[name]
    ]
    assert changed_tables == ["landing", "staging", "dimension", "fact"]


def test_build_factor_raises_on_duplicate_bars(spark, warehouse, listed):
    refresh.load_full(warehouse, landed(spark, SUSPECT_ROWS))
    refresh.build_models(warehouse, listed)
    with pytest.raises(DuplicateBarError, match="B on 2024-01-04"):
        refresh.build_factor(warehouse)
    assert not warehouse.factor.exists()


def test_extract_is_filtered_by_tickers_and_business_days(spark):
    extract_df = landed(
        spark,
        [*make_price_history("A", [1.0] * 8), *make_price_history("b", [1.0] * 9)],
    )
    assert refresh.filter_extract(extract_df, ["a", "B"], days=None).count() == 17
    filtered_df = refresh.filter_extract(extract_df, ["A"], days=3)
    assert collect_sorted_rows(filtered_df, "ticker", "date") == [
        ("A", naive_timestamp(4)),
        ("A", naive_timestamp(7)),
    ]
    assert refresh.filter_extract(extract_df, [], days=None).count() == 17
    with pytest.raises(BadRequestError, match="extract: X, Y"):
        refresh.filter_extract(extract_df, ["A", "y", "X"], days=None)
    with pytest.raises(BadRequestError, match="at least 1"):
        refresh.filter_extract(extract_df, [], days=0)


def test_weekday_job_retries_only_failed_task(warehouse, input_paths):
    with stop_at_commit(2):
        schedule.run_weekday_job(warehouse, *input_paths, retry_delay=0)
    versions = {name: table.version() for name, table in warehouse.tables.items()}
    assert versions == {
        "landing": 1,
        "staging": 2,
        "dimension": 1,
        "fact": 1,
        "factor": 0,
    }
    assert (
        warehouse.staging.read().count()
        == warehouse.fact.read().count()
        == len(VALID_ROWS)
    )


def test_models_are_not_built_when_load_fails_after_two_retries(warehouse, input_paths):
    with pytest.raises(Stop), stop_at_commit(0, 1, 2):
        schedule.run_weekday_job(warehouse, *input_paths, retry_delay=0)
    assert len(warehouse.landing.unused_folders()) == 3
    assert not any(table.exists() for table in warehouse.tables.values())
