"""Brute-force reference implementations for testing the distributed graph algorithms."""

from collections.abc import Iterable

Edge = tuple[str, str]


def kruskal_spanning_forest(edges: Iterable[Edge]) -> list[Edge]:
    """Build a spanning forest by adding edges in the given order, skipping any that form a cycle."""
    forest = []
    for a, b in edges:
        if b not in connected_components(forest).get(a, ()):
            forest.append((a, b))
    return forest


def connected_components(edges: Iterable[Edge]) -> dict[str, set[str]]:
    """Map each node in `edges` to the nodes of its connected component, including itself."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components
