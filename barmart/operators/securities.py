"""The security dimension, its history, and the master list behind both."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    struct,
)

from barmart.operators.ranking import with_row_number
from barmart.operators.timeline import build_version_history

UNKNOWN_SECTOR = "Unknown"
DIMENSION_COLUMNS = ("security_id", "ticker", "security_name", "sector")


def sector_or_unknown(sector: Column | str = "sector") -> Column:
    return coalesce(sector, lit(UNKNOWN_SECTOR)).alias("sector")


def with_sector(frame: DataFrame, master: DataFrame) -> DataFrame:
    """Add the sector that the master list gives for exactly this ticker.

    The list grows with the data, so whether to broadcast it is left to its measured size.
    """
    listed = frame.join(master.select("ticker", "sector"), "ticker", "left")
    return listed.withColumn("sector", sector_or_unknown())


def assign_security_ids(frame: DataFrame) -> DataFrame:
    """The distinct tickers with a `security_id` from 1 in code point order."""
    tickers = frame.select("ticker").distinct()
    return with_row_number(tickers, [asc_nulls_last("ticker")], "security_id")


def build_dimension(priced: DataFrame, master: DataFrame) -> DataFrame:
    """The dimension model: one numbered row per priced ticker, described by the master list.

    Ids shift when a ticker is added; `upsert_dimension` keeps them stable instead.
    """
    listed = assign_security_ids(priced).join(master, "ticker", "left")
    return listed.select("security_id", "ticker", *_description_columns())


def upsert_dimension(
    stored: DataFrame, priced: DataFrame, master: DataFrame, changes: DataFrame
) -> DataFrame:
    """The dimension after adding new tickers and applying the latest edits; ids never move.

    `outcome` says whether a row was inserted, updated or kept.
    """
    last_id = stored.selectExpr("coalesce(max(security_id), 0)").scalar()
    added = assign_security_ids(
        priced.select("ticker").distinct().join(stored, "ticker", "left_anti")
    )
    members = stored.selectExpr(
        "security_id", "ticker", "struct(security_name, sector) AS was"
    ).unionByName(
        added.withColumn("security_id", col("security_id") + last_id),
        allowMissingColumns=True,
    )
    newest = F.max(struct("changed_at", "change_id", "security_name", "sector")).alias(
        "newest"
    )
    current = _union_master_and_changes(master, changes).groupBy("ticker").agg(newest)
    return (
        members.join(current.select("ticker", "newest.*"), "ticker", "left")
        .select("security_id", "ticker", "was", *_description_columns())
        .selectExpr(
            *DIMENSION_COLUMNS,
            """CASE WHEN was IS NULL THEN 'inserted'
                    WHEN was = struct(security_name, sector) THEN 'kept'
                    ELSE 'updated' END AS outcome""",
        )
    )


def build_security_history(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each security's name and sector with its period of validity."""
    records = _union_master_and_changes(master, changes).select(
        "ticker",
        col("changed_at").alias("valid_from"),
        col("change_id").alias("priority"),
        struct(*_description_columns()).alias("state"),
    )
    return build_version_history(records, ["ticker"]).select(
        "ticker",
        "version_no",
        "state.*",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def find_coverage_gaps(versions: DataFrame, master: DataFrame) -> DataFrame:
    """Tickers that are listed but never priced, priced but not listed, or listed incompletely.

    `near_match` names a ticker on the other side that differs only in case or padding, which
    is the usual cause.
    """
    priced = versions.groupBy("ticker").agg(
        count_distinct("trade_date").alias("priced_days"),
        F.max("trade_date").alias("last_date"),
    )
    listed = master.selectExpr(
        "ticker", "security_name IS NULL OR sector IS NULL AS incomplete"
    )
    spellings = "PARTITION BY trim(upper(ticker))"
    return (
        priced.join(listed, "ticker", "full")
        .selectExpr(
            "*",
            f"min(IF(priced_days IS NULL, NULL, ticker)) OVER ({spellings}) AS priced_as",
            f"min(IF(incomplete IS NULL, NULL, ticker)) OVER ({spellings}) AS listed_as",
            """CASE WHEN priced_days IS NULL THEN 'never_priced'
                    WHEN incomplete IS NULL THEN 'not_in_master'
                    WHEN incomplete THEN 'incomplete' END AS problem""",
        )
        .filter("problem IS NOT NULL")
        .selectExpr(
            "ticker",
            "problem",
            "coalesce(priced_days, 0) AS priced_days",
            "last_date",
            """CASE problem WHEN 'never_priced' THEN priced_as
                            WHEN 'not_in_master' THEN listed_as END AS near_match""",
        )
    )


def _description_columns() -> list[Column]:
    return [
        coalesce("security_name", "ticker").alias("security_name"),
        sector_or_unknown(),
    ]


def _union_master_and_changes(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Edits and master rows together; a master row has no time and so sorts before any edit."""
    return changes.unionByName(master, allowMissingColumns=True)
