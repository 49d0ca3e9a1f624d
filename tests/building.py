"""Builders for test rows and DataFrames. Day offsets are relative to Monday, 1 January 2024."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmart.sources.schemas import LANDING, SECURITY_MASTER

NAN = float("nan")
INF = float("inf")

_START = dt.datetime(2024, 1, 1)


class LandingRow(NamedTuple):
    ticker: str | None
    date: dt.datetime | None
    open: float | None
    high: float | None
    low: float | None
    close: float | None
    volume: int | None
    ingested_at: dt.datetime


def naive_timestamp(days: float) -> dt.datetime:
    return _START + dt.timedelta(days=float(days))


def day(number: int) -> dt.date:
    return naive_timestamp(number).date()


def utc_timestamp(days: float) -> dt.datetime:
    return naive_timestamp(days).replace(tzinfo=dt.UTC)


def make_row(
    ticker, day_offset: float, close, at: float | None = None, **overrides
) -> LandingRow:
    """Build a landing row for `day_offset`, ingested at offset `at` (default: 22:30 UTC that day)."""
    ingested_at = utc_timestamp(day_offset // 1 + 0.9375 if at is None else at)
    base_row = LandingRow(
        ticker,
        naive_timestamp(day_offset),
        close,
        close,
        close,
        close,
        100,
        ingested_at,
    )
    return base_row._replace(**overrides)


def make_price_history(
    ticker: str, closes: Iterable[float], at: float | None = None
) -> list[LandingRow]:
    """Build one landing row per closing price, on consecutive days."""
    return [
        make_row(ticker, day_offset, close, at)
        for day_offset, close in enumerate(closes)
    ]


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, values, strict=True)) for values in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def landed(spark: SparkSession, rows: Iterable[LandingRow]) -> DataFrame:
    return make_df(spark, LANDING, rows)


def master(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return make_df(spark, SECURITY_MASTER, rows)


def bars(spark: SparkSession, **closes: Sequence[float | None]) -> DataFrame:
    """Build bars on consecutive days from a list of closes per ticker. None skips a day."""
    return _make_series_df(spark, "close", closes)


def make_returns_df(
    spark: SparkSession, series: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Build daily returns from a list or pandas Series per ticker. None or NaN skips a day."""
    return _make_series_df(spark, "daily_return", series)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column_by_date(df: DataFrame, column: str) -> list:
    """Collect one column of a single-ticker DataFrame, ordered by trade date."""
    return [value for _, value in collect_sorted_rows(df, "trade_date", column)]


def _make_series_df(
    spark: SparkSession, value_column: str, series: Mapping[str, Sequence]
) -> DataFrame:
    rows = [
        (ticker, day(day_offset), value)
        for ticker, values in series.items()
        for day_offset, value in enumerate(values)
        if pd.notna(value)
    ]
    return make_df(
        spark, f"ticker string, trade_date date, {value_column} double", rows
    )
