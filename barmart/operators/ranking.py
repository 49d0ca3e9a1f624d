"""Row numbers and exact medians over groups of any size.

A window or Spark's `median` processes an entire group in one task. These operators instead use
a range-partitioned sort to distribute rows evenly, and combine only the per-partition row counts.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from barmart.functions.windows import cumulative_window
from barmart.operators.skew import broadcast_if_small
from barmart.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_sorted_partition_index(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows and add the partition ID (`_slice`) and 0-based index within it (`_row`)."""
    # Range partition boundaries are sampled. Checkpointing pins them, so downstream steps see
    # the same partitions even if an executor is lost in between.
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df = df.orderBy(*order_by)
    return materialize(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_row": row_index})
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive global row number, starting at 1."""
    indexed = with_sorted_partition_index(df, order_by)
    partition_sizes = dict(indexed.groupBy("_slice").count().collect())
    ordered_sizes = [
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    ]
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=1)
    )
    return indexed.select(
        *df.columns, expr(f"array({offsets_sql})[_slice] + _row").alias(output_col)
    )


def with_group_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 0-based `position` within its group, and the `group_size`.

    Rows with a null in any grouping column are dropped.
    """
    indexed = with_sorted_partition_index(df, [*group_cols, *order_by])
    group_window = Window.partitionBy(*group_cols)
    cumulative_rows = F.sum("rows").over(
        cumulative_window(group_window.orderBy("_slice"))
    )
    offsets = (
        indexed.groupBy(*group_cols, "_slice")
        .agg(count("*").alias("rows"), F.max("_row").alias("last_row"))
        .select(
            *group_cols,
            "_slice",
            (cumulative_rows - col("last_row") - 1).alias("_offset"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    return indexed.join(broadcast_if_small(offsets), [*group_cols, "_slice"]).select(
        *df.columns, expr("_offset + _row AS position"), "group_size"
    )


def exact_median(col_name: str) -> Column:
    """Return an exact median aggregate for groups `with_group_position` ordered by `col_name`."""
    return expr(
        f"avg({col_name}) FILTER (WHERE abs(2 * position + 1 - group_size) <= 1)"
    )
