import random

import pytest

from barmart.operators import graph
from tests.brute_force import connected_components, kruskal_spanning_forest
from tests.building import make_df, collect_sorted_rows

EDGES_SCHEMA = "cost int, ticker_a string, ticker_b string"


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, str, str]]:
    """A random graph with tied costs, a long chain and a star."""
    rng = random.Random(0)
    pairs = {tuple(sorted(rng.sample(range(30), 2))) for _ in range(70)}
    return [
        *((rng.randrange(5), f"R{a:02d}", f"R{b:02d}") for a, b in sorted(pairs)),
        *((n, f"C{n:02d}", f"C{n + 1:02d}") for n in range(20)),
        *((1, "HUB", f"S{n:02d}") for n in range(20)),
    ]


def test_minimum_spanning_forest_matches_kruskal(spark, edges):
    forest_df = graph.minimum_spanning_forest(make_df(spark, EDGES_SCHEMA, edges))
    expected = kruskal_spanning_forest((a, b) for _, a, b in sorted(edges))
    assert collect_sorted_rows(forest_df, "ticker_a", "ticker_b") == sorted(expected)


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(100_000).selectExpr(
        "format_string('%06d', id) AS ticker_a",
        "format_string('%06d', id + 1) AS ticker_b",
    )
    counts_df = (
        graph.connected_components(chain_df)
        .groupBy("component", "component_size")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [("000000", 100_001, 100_001)]


def test_components_are_labeled_by_smallest_ticker(spark, edges):
    edges_df = make_df(spark, EDGES_SCHEMA, edges + edges[:5]).drop("cost")
    components = connected_components((a, b) for _, a, b in edges)
    expected = sorted(
        (ticker, min(members), len(members)) for ticker, members in components.items()
    )
    actual_df = graph.connected_components(edges_df)
    assert (
        collect_sorted_rows(actual_df, "ticker", "component", "component_size")
        == expected
    )
