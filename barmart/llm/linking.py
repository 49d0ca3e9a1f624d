"""Exact similar pairs and connected components under a Jaccard threshold, by prefix filtering.

A set is a `node` with a `size`. Under any fixed term order, two similar sets have a first common
term, and each has enough terms from that point on to cover their overlap. Only a set's rarest
terms therefore need postings. A posting's `reach` is the maximum size of a set it could match.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    struct,
    when,
    xxhash64,
)

from barmart.functions.windows import cumulative_window
from barmart.llm.columns import unit_hash
from barmart.operators.graph import find_component_roots
from barmart.operators.skew import broadcast_if_small, salted_join
from barmart.sources.scratch import materialize_and_count, materialize_as_parquet

# Takes materialized candidate pairs (node, size, other, other_size) and returns the true matches.
Verifier = Callable[[DataFrame], DataFrame]

# Growth factor and minimum base value of the per-iteration comparison budget.
_BUDGET_GROWTH = 8
_LEAST_BUDGET = 2_500_000


def exact_threshold(threshold: float) -> Fraction:
    """Convert the threshold to an exact fraction, so a similarity equal to it counts as a match."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return (
        numerator.cast("long") * threshold.denominator
        >= denominator.cast("long") * threshold.numerator
    )


def apply_prefix_filter(terms: DataFrame, threshold: Fraction) -> DataFrame:
    """Add `reach` to the terms that need a posting, and drop sets that cannot meet the threshold.

    `terms` has one row per `node` and shared `term`, with the node's `size`, the term's
    `frequency` and its `weight` (the number of elements it represents).
    """
    node_window = Window.partitionBy("node").orderBy(desc("frequency"), desc("term"))
    unbounded_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windows = {"rest": cumulative_window(node_window), "shared": unbounded_window}
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = expr(f"rest * {numerator + denominator} DIV {numerator} - size")
    return (
        terms.withColumns(
            {name: F.sum("weight").over(window) for name, window in windows.items()}
        )
        .filter(meets_threshold(col("shared"), col("size"), threshold))
        .withColumn(
            "reach",
            when(meets_threshold(col("rest"), col("size"), threshold), max_match_size),
        )
        .drop(*windows)
    )


def find_similar_pairs(postings: DataFrame, verify: Verifier) -> DataFrame:
    """Return each similar pair of nodes once, given their postings (term, node, size, reach)."""
    labeled = postings.withColumn("root", col("node"))
    return verify(
        materialize_as_parquet(
            _generate_candidates(labeled, labeled).filter("node < other")
        )
    )


def linked_roots(postings: DataFrame, verify: Verifier) -> DataFrame:
    """Return the connected component `root` of each `node` that has a match.

    Each term's pivot is compared with its other postings, which connects a group of
    near-duplicates with one comparison per node. After that, only terms that span multiple
    components matter. Postings outside a term's largest component are compared with all of its
    postings, in growing batches until none remain; nodes in one component are never compared again.
    """
    pending = postings.withColumn("root", col("node"))
    candidates, budget = materialize_and_count(
        _generate_candidates(_select_pivot_postings(pending), pending)
    )
    roots = find_component_roots(verify(candidates))
    while True:
        pending, n_comparisons = materialize_and_count(
            _cross_component_postings(pending, roots), col("n_rivals")
        )
        if not n_comparisons:
            return roots
        budget = _BUDGET_GROWTH * max(budget, _LEAST_BUDGET)
        is_probe = (col("n_rivals") > 0) & (unit_hash("node") < budget / n_comparisons)
        candidates = materialize_as_parquet(
            _generate_candidates(pending.filter(is_probe), pending)
        )
        edges, n_edges = materialize_and_count(
            verify(candidates).select("node", "other")
        )
        if n_edges:
            root_edges = roots.filter("node <> root").selectExpr(
                "node", "root AS other"
            )
            roots = find_component_roots(edges.union(root_edges))
        if budget >= n_comparisons:
            return roots
        pending = pending.filter(~is_probe)


def with_component_id(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's `node` with `component_id`, the minimum `doc_id` in its component.

    A row with a null node forms its own component.
    """
    members = members.withColumn("node", coalesce("node", xxhash64("doc_id")))
    labeled = salted_join(members, roots, ["node"], "left")
    labeled = materialize_as_parquet(
        labeled.withColumn("root", coalesce("root", "node")).drop("node")
    )
    component_ids = labeled.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return salted_join(labeled, component_ids, ["root"], "inner").drop("root")


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose id is their `component_id`, dropping duplicate rows.

    Only dropped or duplicated ids are joined, so texts are not shuffled when there are few of them.
    """
    is_canonical = bool_or(col("doc_id").eqNullSafe(col("component_id")))
    id_stats = components.groupBy("doc_id").agg(
        is_canonical.alias("stays"), count("*").alias("rows")
    )
    affected_ids = broadcast_if_small(id_stats.filter("NOT stays OR rows > 1"))
    same_id = docs["doc_id"].eqNullSafe(affected_ids["doc_id"])
    unique_docs = docs.join(affected_ids, same_id, "left_anti")
    duplicate_ids = affected_ids.filter("stays")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_docs = docs.join(duplicate_ids, same_id, "left_semi")
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _select_pivot_postings(postings: DataFrame) -> DataFrame:
    """Select the posting with the most slack (`reach - size`) for each term."""
    sort_key = struct(expr("reach - size AS room"), "node", "size", "reach", "root")
    pivots = postings.groupBy("term").agg(F.max(sort_key).alias("best"))
    # AQE can split a skewed join against a materialized table, but not against an aggregate.
    return materialize_as_parquet(pivots.select("term", "best.*"))


def _generate_candidates(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Join probes to postings on `term`, keeping cross-component pairs within the size bounds."""
    other_postings = postings.selectExpr(
        "term", "node other", "size other_size", "reach other_reach", "root other_root"
    )
    return (
        salted_join(other_postings, probes, ["term"], "inner")
        .filter("root <> other_root AND other_size <= reach AND size <= other_reach")
        .select("node", "size", "other", "other_size")
        .distinct()
    )


def _cross_component_postings(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the postings that could still connect two components.

    `n_rivals` counts the term's other postings, or is 0 within the term's largest component.
    """
    labeled = (
        postings.select("term", "node", "size", "reach")
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    largest_component = F.max(struct("holders", "root")).alias("largest")
    size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    term_stats = (
        labeled.groupBy("term", "root")
        .agg(count("*").alias("holders"), *size_bounds)
        .groupBy("term")
        .agg(largest_component, F.sum("holders").alias("holders"), *size_bounds)
        .filter("holders > largest.holders")
        .withColumnsRenamed({"size": "least_size", "reach": "most_reach"})
    )
    return (
        salted_join(labeled, materialize_as_parquet(term_stats), ["term"], "inner")
        .filter("size <= most_reach AND least_size <= reach")
        .selectExpr(
            *labeled.columns, "IF(root = largest.root, 0, holders - 1) AS n_rivals"
        )
    )
