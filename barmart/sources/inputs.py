"""Parquet readers that apply the declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from barmart.errors import MissingColumnError
from barmart.functions.prices import nan_to_null
from barmart.sources.schemas import INPUT_SCHEMAS, LANDING


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.read.schema(schema).parquet().limit(0)


def read_external_files(
    spark: SparkSession, path: str, schema: StructType = LANDING
) -> DataFrame:
    """Read external Parquet files and cast their columns to the declared types.

    Raises MissingColumnError if a declared column is missing. Otherwise Spark would fill it with
    nulls, which a load would then persist permanently.
    """
    df = spark.read.parquet(path)
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    if missing := [name for name in schema.names if name not in source_types]:
        raise MissingColumnError(f"{path} lacks the column(s) {', '.join(missing)}")
    return df.select(
        *(_cast_to_declared_type(source_types[field.name], field) for field in schema)
    )


def _cast_to_declared_type(source_type: DataType, target_field: StructField) -> Column:
    value = col(target_field.name)
    # Tools without nullable integers write them as floats, with NaN for missing values.
    if isinstance(source_type, FractionalType) and isinstance(
        target_field.dataType, IntegralType
    ):
        value = F.round(nan_to_null(target_field.name))
    return value.cast(target_field.dataType).alias(target_field.name)
