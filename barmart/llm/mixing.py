"""Weighted mixing of data sources, with a cap on the number of epochs per source.

A mix plan has one row per source and determines how many copies of each document to include.
A null source is treated like any other source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from barmart.functions.windows import cumulative_window
from barmart.llm.columns import (
    unique_column_name,
    unit_hash,
    with_struct_fields,
    split_words,
)
from barmart.operators.ranking import with_row_number
from barmart.operators.skew import broadcast_if_small
from barmart.sources.scratch import materialize, materialize_as_parquet

_NUM_BUCKETS = 4096


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `source` and `size` in words (0 for a null text)."""
    word_count = size(split_words("text")).cast("long")
    return materialize_as_parquet(
        docs.select("doc_id", "source", word_count.alias("size"))
    )


def assign_cyclic_weights(doc_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = doc_sizes.select("source").distinct()
    numbered = with_row_number(sources, [asc_nulls_last("source")], "number")
    weight = lit([float(value) for value in weights])[
        (col("number") - 1) % len(weights)
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    total_epochs: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Allocate `total_epochs` times the corpus size by `weights`, up to `max_epochs` per source.

    The plan has each source's `source_size`, `target`, full epoch count (`whole`) and `cutoff`.
    Documents whose seeded hash is below the cutoff get one extra copy, which brings the source
    within half a document of its target word count.

    A source with no positive weight or no words has a target of 0. If the caps sum to less than
    the requested total, every weighted source is allocated its cap.
    """
    buckets = materialize(
        doc_sizes.groupBy(
            "source", floor(_sampling_hash(lit(seed)) * _NUM_BUCKETS).alias("bucket")
        ).agg(F.sum("size").alias("size"))
    )
    sources = materialize(
        buckets.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            expr("greatest(max(weight), 0D) AS weight"),
        )
        .filter("source_size IS NOT NULL")
        .withColumn("cap", col("source_size") * float(max_epochs))
    )
    words_per_weight = _solve_words_per_weight(sources, total_epochs)
    targets = (
        sources.withColumn("target", least("cap", col("weight") * words_per_weight))
        .withColumn(
            "whole", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .select("source", "source_size", "target", "whole", lit(seed).alias("seed"))
    )
    return _join_on_source(
        targets, _compute_sampling_cutoffs(doc_sizes, buckets, targets), "left"
    )


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's number of `copies` in the mix, and its source's `source_size` and `target`.

    Sampling depends only on the seed and `doc_id`, so rows of a source with the same id (including
    null) get the same number of copies. Sources missing from the plan get zero copies.
    """
    temp_col = unique_column_name(docs, "share")
    allocations = broadcast_if_small(plan.select("source", struct("*").alias(temp_col)))
    allocation = col(temp_col)
    extra_copy = when(
        _sampling_hash(allocation["seed"]) < allocation["cutoff"], 1
    ).otherwise(0)
    copies = coalesce(allocation["whole"] + extra_copy, lit(0)).alias("copies")
    fields = struct(
        *(allocation[field].alias(field) for field in ("source_size", "target")), copies
    )
    return with_struct_fields(_join_on_source(docs, allocations, "left"), fields).drop(
        temp_col
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged as many times as the plan specifies."""
    rows = with_copy_counts(
        docs.select("doc_id", "source", struct("*").alias("row")), plan
    )
    return rows.select("row", explode(expr("array_repeat(0, int(copies))"))).select(
        "row.*"
    )


def _sampling_hash(seed: Column) -> Column:
    return unit_hash(seed, "doc_id")


def _join_on_source(
    rows: DataFrame, sources: DataFrame, how: str = "inner"
) -> DataFrame:
    join_key = unique_column_name(rows, "planned_source")
    renamed = sources.withColumnRenamed("source", join_key)
    return rows.join(renamed, col("source").eqNullSafe(col(join_key)), how).drop(
        join_key
    )


def _solve_words_per_weight(sources: DataFrame, total_epochs: float) -> float:
    """Find the words per unit weight by repeatedly capping sources and reallocating the excess."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= col("cap")
        remaining_words = F.sum("source_size") * total_epochs - F.sum(
            col("cap") * is_capped.cast("int")
        )
        estimate_df = sources.select(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        )
        if (estimate := estimate_df.first()[0] or 0.0) <= words_per_weight:
            return words_per_weight
        words_per_weight = estimate


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, buckets: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute the hash cutoff that samples enough documents for each source's fractional epoch.

    Per-bucket totals locate the cutoff's hash bucket, so only that bucket's documents are sorted.
    """

    def sum_preceding_words(order_col: str) -> Column:
        window = cumulative_window(Window.partitionBy("source").orderBy(order_col))
        return F.sum("size").over(window) - col("size")

    cutoff_buckets = (
        _join_on_source(
            buckets.withColumn("before", sum_preceding_words("bucket")), targets
        )
        .withColumn("wanted", expr("target - whole * source_size - before"))
        .filter("wanted > 0 AND wanted <= size")
        .select("source", "seed", "bucket", "wanted")
    )
    exceeds_target = col("before") + col("size") / 2 > col("wanted")
    bucket_end = (col("bucket") + 1) / _NUM_BUCKETS
    return (
        _join_on_source(doc_sizes, broadcast_if_small(cutoff_buckets))
        .withColumn("draw", _sampling_hash(col("seed")))
        .filter(floor(col("draw") * _NUM_BUCKETS) == col("bucket"))
        .groupBy("source", "bucket", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", sum_preceding_words("draw"))
        .groupBy("source")
        .agg(
            F.min(when(exceeds_target, col("draw")).otherwise(bucket_end)).alias(
                "cutoff"
            )
        )
    )
