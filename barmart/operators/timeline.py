"""Skew-tolerant scans over ingestion time, where the row count per ticker is unbounded."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lead, row_number, struct

from barmart.functions.windows import preceding_window, ticker_window
from barmart.operators.ranking import with_sorted_partition_index, with_group_position
from barmart.operators.skew import HOT_KEY_THRESHOLD, route_by_key_size


def running_max(events: DataFrame) -> DataFrame:
    """Compute each ticker's maximum `value` before (`earlier`) and through (`so_far`) each `instant`.

    Rows with the same timestamp are aggregated first. The scan then runs within balanced range
    partitions and across their maxima, so a hot ticker spans tasks even if its timestamps cluster.
    """
    aggregated = events.groupBy("instant", "ticker").agg(F.max("value").alias("value"))
    partitioned = with_sorted_partition_index(aggregated, ["ticker", "instant"])
    partition_key = ["ticker", "_slice"]
    preceding_partitions = preceding_window(ticker_window().orderBy("_slice"))
    prefix_maxima = (
        partitioned.groupBy(*partition_key)
        .agg(F.max("value").alias("value"))
        .select(
            *partition_key, F.max("value").over(preceding_partitions).alias("carried")
        )
    )
    preceding_rows = preceding_window(
        Window.partitionBy(*partition_key).orderBy("instant")
    )
    return (
        partitioned.join(prefix_maxima, partition_key)
        .withColumn("earlier", greatest("carried", F.max("value").over(preceding_rows)))
        .select(
            "ticker", "instant", "earlier", greatest("earlier", "value").alias("so_far")
        )
    )


def build_version_history(
    records: DataFrame, key: Sequence[str], hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Build an SCD Type 2 history of each key's `state`, with numbered validity periods.

    `records` contains the key, `valid_from` (null means no lower bound), a `state` struct and a
    `priority`. Records with the same timestamp are deduplicated by highest priority, then highest
    state. A record whose state is unchanged does not start a new version. The result has the key,
    `version_no`, `state`, `valid_from` and `valid_to`.

    Ordinary keys use a window. Hot keys, which have too many records for one task, are
    range-sorted instead, and adjacent rows are found by a self-join on position.
    """
    return route_by_key_size(
        records,
        key,
        ordinary=lambda rows: _build_versions(rows, list(key), _neighbour_by_window),
        hot=lambda rows: _build_versions(rows, list(key), _neighbour_by_join),
        hot_rows=hot_rows,
    )


def _build_versions(
    records: DataFrame, key: list[str], with_neighbour: Callable
) -> DataFrame:
    top_priority_state = F.max(struct("priority", "state"))["state"].alias("state")
    deduplicated = records.groupBy("valid_from", *key).agg(top_priority_state)
    changed = with_neighbour(deduplicated, key, "state", -1).filter(
        "NOT state <=> neighbour"
    )
    periods = with_neighbour(changed.select(deduplicated.columns), key, "valid_from", 1)
    return periods.selectExpr(
        *key,
        "position + 1L AS version_no",
        "state",
        "valid_from",
        "neighbour AS valid_to",
    )


def _neighbour_by_window(
    rows: DataFrame, key: list[str], column: str, step: int
) -> DataFrame:
    history_window = Window.partitionBy(*key).orderBy("valid_from")
    return rows.withColumns(
        {
            "position": row_number().over(history_window) - 1,
            "neighbour": lead(column, step).over(history_window),
        }
    )


def _neighbour_by_join(
    rows: DataFrame, key: list[str], column: str, step: int
) -> DataFrame:
    indexed = with_group_position(rows, key, ["valid_from"])
    shifted = indexed.selectExpr(
        *key, f"position - ({step}) AS position", f"{column} AS neighbour"
    )
    return indexed.join(shifted, [*key, "position"], "left")
