"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LANDING = _build_schema(
    ticker=StringType(),
    date=TimestampNTZType(),
    open=DoubleType(),
    high=DoubleType(),
    low=DoubleType(),
    close=DoubleType(),
    volume=LongType(),
    ingested_at=TimestampType(),
)

SECURITY_MASTER = _build_schema(
    ticker=StringType(), security_name=StringType(), sector=StringType()
)

SECURITY_CHANGES = _build_schema(
    change_id=LongType(),
    ticker=StringType(),
    security_name=StringType(),
    sector=StringType(),
    changed_at=TimestampType(),
)

CORPORATE_ACTIONS = _build_schema(
    action_id=LongType(),
    ticker=StringType(),
    action_type=StringType(),
    ex_date=DateType(),
    amount=DoubleType(),
    announced_at=TimestampType(),
)

FEED_RESPONSES = _build_schema(
    response_id=LongType(),
    ticker=StringType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)

RUN_REQUESTS = _build_schema(
    request_id=LongType(),
    tickers=ArrayType(StringType()),
    n_days=IntegerType(),
    requested_at=TimestampType(),
)

INPUT_SCHEMAS = {
    "raw_prices": LANDING,
    "full_extract": LANDING,
    "nightly_extracts": LANDING,
    "security_master": SECURITY_MASTER,
    "security_changes": SECURITY_CHANGES,
    "corporate_actions": CORPORATE_ACTIONS,
    "feed_responses": FEED_RESPONSES,
    "run_requests": RUN_REQUESTS,
}
