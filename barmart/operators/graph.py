"""Minimum spanning forests and connected components.

Both use Boruvka's algorithm to contract the graph: every node merges along its minimum-weight
edge, so each round of joins and aggregations at least halves the node count. Every step is
materialized to keep query plans short and let adaptive query execution split skewed joins on
high-degree nodes.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct

from barmart.sources.scratch import materialize_and_count, materialize_as_parquet

_HOPS_PER_STEP = 5


class _ContractionRound(NamedTuple):
    """The edges selected in one round, and the `root` that each `node` was merged into."""

    edges: DataFrame
    roots: DataFrame


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the minimum spanning forest of the edges between `ticker_a` and `ticker_b`.

    Edges are compared by their columns from left to right; smaller values mean a lower weight.
    """
    weighted_edges = edges.selectExpr(
        "struct(*) AS edge", "ticker_a AS node", "ticker_b AS other"
    )
    return reduce(
        DataFrame.union, (selected for selected, _ in _contract_graph(weighted_edges))
    ).distinct()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each endpoint of the (`node`, `other`) edges to its component, as (`node`, `root`) rows."""
    # With equal weights, each node picks its smallest neighbour, so the root is the smallest node.
    weighted_edges = edges.selectExpr("struct(0 AS cost) AS edge", "node", "other")
    members, *later_roots = (roots for _, roots in _contract_graph(weighted_edges))
    for roots in later_roots:
        joined = members.join(
            roots.selectExpr("node AS root", "root AS next"), "root", "left"
        )
        members = joined.selectExpr("node", "coalesce(next, root) AS root")
    return materialize_as_parquet(members) if later_roots else members


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `ticker` that has an edge with its `component` (smallest ticker) and its size."""
    node_pairs = edges.selectExpr("ticker_a AS node", "ticker_b AS other")
    members = find_component_roots(node_pairs).selectExpr(
        "node AS ticker", "root AS component"
    )
    sizes = members.groupBy("component").agg(count("*").alias("component_size"))
    return members.join(materialize_as_parquet(sizes), "component")


def _contract_graph(edges: DataFrame) -> Iterator[_ContractionRound]:
    """Yield one or more contraction rounds, stopping when no edge connects two distinct nodes."""
    active_edges = materialize_as_parquet(edges)
    while True:
        symmetric_edges = active_edges.selectExpr(
            "edge", "stack(2, node, other, other, node) AS (node, other)"
        )
        min_edges = symmetric_edges.groupBy("node").agg(
            F.min(struct("edge", "other")).alias("choice")
        )
        selected_edges = materialize_as_parquet(min_edges.select("node", "choice.*"))
        roots = _resolve_roots(selected_edges.selectExpr("node", "other AS root"))
        yield _ContractionRound(selected_edges.select("edge.*"), roots)
        active_edges, remaining_count = materialize_and_count(
            _contract_edges(active_edges, roots)
        )
        if not remaining_count:
            return


def _resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each `node`'s root by pointer jumping; each materialized step multiplies the stride.

    Every chain ends in two nodes that point to each other; the smaller becomes the root.
    """
    while True:
        next_hops = pointers.selectExpr("node AS root", "root AS next")
        paths = pointers.withColumn("previous", col("node"))
        for _ in range(_HOPS_PER_STEP):
            paths = paths.join(next_hops, "root").selectExpr(
                "node", "next = previous AS arrived", "root AS previous", "next AS root"
            )
        endpoints = paths.selectExpr(
            "node", "IF(arrived, least(previous, root), root) root", "arrived"
        )
        updated_pointers, unresolved_count = materialize_and_count(
            endpoints, ~col("arrived")
        )
        pointers = updated_pointers.drop("arrived")
        if not unresolved_count:
            return pointers


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the minimum-weight edge between each pair of merged nodes."""
    return (
        edges.join(roots, "node")
        .join(roots.selectExpr("node AS other", "root AS other_root"), "other")
        .filter("root <> other_root")
        .groupBy(
            least("root", "other_root").alias("node"),
            greatest("root", "other_root").alias("other"),
        )
        .agg(F.min("edge").alias("edge"))
    )
