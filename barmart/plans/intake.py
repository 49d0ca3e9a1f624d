"""Landing table jobs: feed ingestion, validation, repair and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from barmart.operators.bars import ALL_FIELDS, compact, build_daily_bars
from barmart.operators.quality import SOUND, with_verdict
from barmart.operators.repair import to_extract, repair_bars
from barmart.sources.feed import (
    get_invalid_responses,
    explode_feed_bars,
    parse_responses,
)
from barmart.sources.schemas import LANDING
from barmart.sources.scratch import materialize
from barmart.sources.table import month_partition, write_partitioned
from barmart.sources.warehouse import Warehouse

FEED_BARS = "raw/feed_prices"
FEED_QUARANTINE = "quarantine/feed_responses"
VALIDATED = "raw/validated_prices"
COMPACTED = "raw/compacted_prices"
REPAIRED = "raw/repaired_prices"
REPAIRS = "audit/repairs"


def ingest_feed(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Write bars from valid responses in the landing schema, and quarantine invalid responses.

    Returns the bars with their source response and array position.
    """
    bars = explode_feed_bars(parse_and_quarantine_responses(warehouse, responses))
    warehouse.table(FEED_BARS).replace(bars.select(LANDING.names))
    return bars


def parse_and_quarantine_responses(
    warehouse: Warehouse, responses: DataFrame
) -> DataFrame:
    """Parse responses and quarantine the invalid ones, skipping any already quarantined."""
    # Parsing is expensive, so materialize the result. Only invalid responses still need their body.
    parsed = parse_responses(responses)
    parsed = materialize(
        parsed.withColumn("body", expr("IF(reason IS NULL, NULL, body)"))
    )
    quarantine = warehouse.table(FEED_QUARANTINE)
    invalid = get_invalid_responses(parsed)
    quarantine.append(
        invalid.join(
            quarantine.read_or_empty(invalid.schema), "response_id", "left_anti"
        )
    )
    return parsed


def validate_rows(warehouse: Warehouse, landing_df: DataFrame) -> DataFrame:
    """Write valid rows unchanged to `status=passed`, and the rest to `status=quarantined` by verdict.

    A single write ensures that every row ends up in exactly one of the two partitions. Returns all
    written rows, with `status` and `verdict`.
    """
    status = when(col("verdict") == SOUND, "passed").otherwise("quarantined")
    validated = with_verdict(landing_df).withColumn("status", status)
    with warehouse.folder.publishing(VALIDATED) as temp_dir:
        validated.write.partitionBy("status", "verdict").parquet(
            warehouse.folder.path(temp_dir)
        )
    return warehouse.spark.read.schema(validated.schema).parquet(
        warehouse.folder.path(VALIDATED)
    )


def repair_landing(
    warehouse: Warehouse, landing_df: DataFrame, actions: DataFrame
) -> DataFrame:
    """Write a repaired extract that passes the quality gate, for a full refresh to load.

    Returns the stored audit records of bars that were withheld or had a price level shift.
    """
    repaired = materialize(
        repair_bars(build_daily_bars(landing_df, ALL_FIELDS), actions)
    )
    with warehouse.folder.publishing(REPAIRED) as temp_dir:
        to_extract(repaired).write.parquet(warehouse.folder.path(temp_dir))
    return warehouse.table(REPAIRS).replace(repaired.filter("repair IS NOT NULL"))


def compact_landing(warehouse: Warehouse, landing_df: DataFrame) -> DataFrame:
    """Write a copy of the landing data without superseded rows, partitioned by month.

    Returns the written rows, including the `month_start` partition column.
    """
    with warehouse.folder.publishing(COMPACTED) as temp_dir:
        path = warehouse.folder.path(temp_dir)
        write_partitioned(
            compact(landing_df), "month_start", month_partition("date"), path
        )
    schema = f"{LANDING.toDDL()}, month_start date"
    return warehouse.spark.read.schema(schema).parquet(warehouse.folder.path(COMPACTED))
