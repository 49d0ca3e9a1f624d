"""Input readers shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barmart.operators.bars import CLOSE_ONLY, build_daily_bars
from barmart.operators.metrics import compute_valid_returns
from barmart.sources.inputs import input_path, read_external_files, read_input


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_prices")


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "security_master")


def read_extract(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an extract of bars for loading, checking it for missing columns."""
    return read_external_files(spark, input_path(data_dir, table_name))


def read_bars(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = CLOSE_ONLY
) -> DataFrame:
    return build_daily_bars(read_landed(spark, data_dir), fields)


def read_valid_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_valid_returns(read_bars(spark, data_dir))
