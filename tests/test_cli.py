import pytest

from barmart.cli import WAREHOUSE_VARIABLE, main
from barmart.plans import intake, reporting, upserts
from barmart.sources.inputs import input_path


@pytest.fixture
def barmart(warehouse, messy_dir, monkeypatch):
    """Return a CLI runner for the test warehouse. Keyword arguments map options to input tables."""
    monkeypatch.setenv(WAREHOUSE_VARIABLE, warehouse.folder.location)

    def run_cli(*args: str, **input_tables: str) -> int:
        path_options = [
            f"--{option}={input_path(messy_dir, name)}"
            for option, name in input_tables.items()
        ]
        return main([*args, *path_options])

    return run_cli


def test_weekday_tasks_run_separately_and_failed_quality_gate_exits_nonzero(
    barmart, caplog
):
    assert barmart("transform", master="security_master") == 1
    assert "no table has been written" in caplog.text
    assert barmart("load", extract="raw_prices") == 0
    assert barmart("transform", master="security_master") == 0
    assert barmart("check") == 1
    assert "no_duplicate_grain" in caplog.text


def test_quality_gate_fails_on_raw_extract_and_passes_after_repair(barmart, warehouse):
    assert barmart("run", extract="raw_prices", master="security_master") == 1
    assert barmart("repair", actions="corporate_actions") == 0
    extract_option = f"--extract={warehouse.folder.path(intake.REPAIRED)}"
    assert (
        barmart("run", "--full-refresh", extract_option, master="security_master") == 0
    )


def test_repair_run_publishes_rows_ingested_by_feed_run(barmart, warehouse):
    barmart("feed-run", responses="feed_responses", master="security_master")
    assert (
        barmart("repair-run", actions="corporate_actions", master="security_master")
        == 0
    )
    assert not warehouse.exports["fact"].read().isEmpty()


def test_load_rejects_extract_with_wrong_schema(barmart, warehouse, caplog):
    assert barmart("load", extract="security_master") == 1
    assert "lacks the column(s) date" in caplog.text
    assert not warehouse.landing.exists()


def test_missing_path_exits_nonzero_but_empty_inbox_succeeds(barmart, tmp_path, caplog):
    assert barmart("load", extract="nowhere") == 1
    assert "PATH_NOT_FOUND" in caplog.text
    (tmp_path / "inbox").mkdir()
    assert barmart("stream", "bars", "--inbox", str(tmp_path / "inbox")) == 0


def test_landing_table_jobs_persist_their_outputs(barmart, warehouse):
    assert barmart("weekday", extract="full_extract", master="security_master") == 0
    assert barmart("feed", responses="feed_responses") == 0
    assert barmart("validate") == barmart("compact") == 0
    assert barmart("correct", extract="nightly_extracts") == barmart("settle") == 0
    security_inputs = {"master": "security_master", "changes": "security_changes"}
    assert barmart("securities", extract="nightly_extracts", **security_inputs) == 0
    assert barmart("serve", requests="run_requests") == 0
    for name in (
        intake.FEED_QUARANTINE,
        upserts.SECURITY_HISTORY,
        upserts.STABLE_DIMENSION,
    ):
        assert not warehouse.table(name).read().isEmpty()
    assert not reporting.request_exposure_table(warehouse).read().isEmpty()
    assert warehouse.folder.has(intake.VALIDATED) and warehouse.folder.has(
        intake.COMPACTED
    )


def test_query_output_can_be_used_as_stream_source(
    barmart, spark, warehouse, messy_dir, tmp_path
):
    inbox = str(tmp_path / "inbox")
    assert (
        barmart("query", "incremental_load", "--data", messy_dir, "--output", inbox)
        == 0
    )
    assert barmart("stream", "load", "--inbox", inbox) == 0
    assert warehouse.landing.read().count() == spark.read.parquet(inbox).count() > 0
