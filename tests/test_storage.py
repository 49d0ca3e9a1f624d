from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, to_date

from barmart.errors import MissingColumnError, MissingTableError
from barmart.sources.inputs import read_external_files
from barmart.sources.schemas import LANDING
from barmart.sources.scratch import scratch_folder
from barmart.sources.table import month_partition
from tests.building import day, make_df, landed, make_row, collect_sorted_rows

DATE_VALUE_SCHEMA = "trade_date date, value int"


def make_partially_failing_df(spark):
    """Return a DataFrame whose write fails in one task after others have written their partitions."""
    value = expr("IF(id = 7, raise_error('lost executor'), int(id))")
    range_df = spark.range(8, numPartitions=8)
    return range_df.select(lit(day(0)).alias("trade_date"), value.alias("value"))


def test_table_is_created_on_first_write(spark, warehouse):
    table = warehouse.table("t")
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()
    table.append(make_df(spark, DATE_VALUE_SCHEMA, []))
    assert warehouse.table("t").read().columns == ["trade_date", "value"]


def test_append_matches_columns_by_name_and_preserves_existing_tags(spark, warehouse):
    table = warehouse.table("t")
    table.replace(make_df(spark, DATE_VALUE_SCHEMA, [(day(0), 1)]), source="first")
    appended_df = table.append(
        make_df(spark, "value int, trade_date date", [(2, day(1))]), batch_id=4
    )
    reopened_table = warehouse.table("t")
    assert collect_sorted_rows(appended_df) == [(day(1), 2)]
    assert collect_sorted_rows(reopened_table.read()) == [(day(0), 1), (day(1), 2)]
    assert (reopened_table.tag("source"), reopened_table.tag("batch_id")) == (
        "first",
        4,
    )


def test_adopted_external_files_are_read_in_place_and_never_modified(
    spark, warehouse, tmp_path
):
    external_dir = tmp_path / "existing"
    table = warehouse.table("t")
    df = make_df(spark, DATE_VALUE_SCHEMA, [(day(0), 1)])
    df.write.parquet(str(external_dir))
    original_files = sorted(external_dir.iterdir())
    table.adopt(str(external_dir), df.schema)
    table.append(df)
    assert table.read().count() == 2
    table.replace(df)
    assert sorted(external_dir.iterdir()) == original_files
    assert not any("existing" in path for path in table.unused_folders())


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    table = warehouse.table("t")
    snapshot_df = table.replace(make_df(spark, DATE_VALUE_SCHEMA, [(day(0), 1)]))
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert collect_sorted_rows(table.read(), "value") == [(2,)]
    assert collect_sorted_rows(snapshot_df, "value") == [(1,)]


@pytest.mark.parametrize("change", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, change):
    table = warehouse.table("t")
    table.replace(make_df(spark, DATE_VALUE_SCHEMA, [(day(0), 99)]))
    with pytest.raises((PySparkException, Py4JJavaError), match="lost executor"):
        getattr(table, change)(make_partially_failing_df(spark))
    assert collect_sorted_rows(warehouse.table("t").read(), "value") == [(99,)]
    assert len(table.unused_folders()) == 1


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("t", month_partition("trade_date"))
    original_df = table.replace(
        make_df(spark, DATE_VALUE_SCHEMA, [(day(0), 1), (day(40), 2), (day(41), 3)])
    )
    table.upsert(
        make_df(spark, DATE_VALUE_SCHEMA, [(day(41), 4), (day(70), 5)]), ["trade_date"]
    )
    assert collect_sorted_rows(table.read(), "value") == [(1,), (2,), (4,), (5,)]
    (unchanged_file,) = set(original_df.inputFiles()) & set(table.read().inputFiles())
    assert "2024-01-01" in unchanged_file


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    df = make_df(spark, DATE_VALUE_SCHEMA, [(day(0), 1)])
    table = warehouse.table("t")
    table.replace(df)

    def merge_with_concurrent_append(existing_df, changes_df):
        warehouse.table("t").append(df)
        return changes_df

    with pytest.raises(FileExistsError):
        table.merge(df, merge_with_concurrent_append)
    assert table.read().count() == 2


def test_failed_export_preserves_previous_export(spark, warehouse):
    export = warehouse.exports["fact"]
    export.replace(make_df(spark, DATE_VALUE_SCHEMA, [(day(0), 99)]), "first")
    with pytest.raises((PySparkException, Py4JJavaError), match="lost executor"):
        export.replace(make_partially_failing_df(spark), "second")
    assert (collect_sorted_rows(export.read(), "value"), export.source()) == (
        [(99,)],
        "first",
    )


def test_unused_folders_lists_exactly_the_unreferenced_folders(spark, warehouse):
    table = warehouse.table("marts/t", month_partition("trade_date"))
    export = warehouse.exports["fact"]
    for day_offset in (0, 40, 41):
        table.upsert(
            make_df(spark, DATE_VALUE_SCHEMA, [(day(day_offset), 1)]), ["trade_date"]
        )
        export.replace(table.read(), "source")
    unused_folders = warehouse.unused_folders()
    assert sorted(Path(path).parent.name for path in unused_folders) == [
        "_replaced",
        "_replaced",
        "data",
    ]
    active_files = table.read().inputFiles() + export.read().inputFiles()
    assert not any(path in file for path in unused_folders for file in active_files)


def test_extract_with_missing_columns_is_rejected(spark, tmp_path):
    path = str(tmp_path / "extract")
    landed(spark, [make_row("A", 0, 1.0)]).drop("low", "volume").write.parquet(path)
    with pytest.raises(MissingColumnError, match="low, volume"):
        read_external_files(spark, path)


def test_extract_is_conformed_to_landing_schema(spark, tmp_path):
    path = str(tmp_path / "extract")
    rows = [make_row("A", 0, 1.0), make_row("B", 0, 2.0, volume=None)]
    nonconforming_columns = {
        "Date": to_date("date"),
        "Close": col("close").cast("int"),
        "Volume": expr("coalesce(volume - 0.3D, double('NaN'))"),
        "Note": lit("extra"),
    }
    landed(spark, rows).withColumns(nonconforming_columns).write.parquet(path)
    extract_df = read_external_files(spark, path)
    assert (extract_df.schema, collect_sorted_rows(extract_df)) == (LANDING, rows)


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    cluster_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_spark, "test")


def test_scratch_folders_are_unique_and_under_shared_checkpoint_dir(spark):
    first_dir, second_dir = (
        Path(scratch_folder(spark, "test").removeprefix("file:")) for _ in range(2)
    )
    checkpoint_root = Path(
        spark.sparkContext.getCheckpointDir().removeprefix("file:")
    ).parent
    assert first_dir != second_dir
    assert first_dir.is_dir() and first_dir.is_relative_to(checkpoint_root)
