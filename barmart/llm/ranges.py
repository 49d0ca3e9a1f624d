"""Range partitioning of documents by id.

Unlike with `repartitionByRange`, the bounds are fixed before the shuffle. A retried task gets
the same rows, and callers can look up the bounds of adjacent ranges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    when,
)


def compute_id_bounds(docs: DataFrame, n_ranges: int) -> list[int]:
    """Return the maximum `doc_id` of each of up to `n_ranges` ranges with similar row counts.

    If there are no ids, return a single range with the upper bound 0.
    """
    percentiles = expr(
        f"array({', '.join(f'{(n + 1) / n_ranges}D' for n in range(n_ranges))})"
    )
    accuracy = max(10_000, 10 * n_ranges)
    approx_bounds = docs.select(
        percentile_approx("doc_id", percentiles, accuracy)
    ).first()[0]
    # The quantiles are computed as doubles, which cannot represent every 64-bit id exactly.
    ranges = docs.groupBy(
        range_index(sorted(set(approx_bounds or [0]))).alias("number")
    )
    return sorted(
        max_id or 0 for _, max_id in ranges.agg(F.max("doc_id")).collect()
    ) or [0]


def bounds_array(bounds: list[int]) -> Column:
    return expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")


def range_index(bounds: list[int]) -> Column:
    """Find the zero-based range index of `doc_id` by binary search. Null ids map to range 0."""
    strides = lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        exceeds_bound = col("doc_id") > get(bounds_array(bounds), index + stride - 1)
        return when(exceeds_bound, index + stride).otherwise(index)

    return aggregate(strides, lit(0), advance)
