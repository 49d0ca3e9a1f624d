import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from barmart.llm import jaccard_join, linking
from barmart.llm.jaccard_join import JoinSettings, jaccard_components, jaccard_pairs
from tests.brute_force import connected_components
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    replace_random_words,
    with_clashing_columns,
    split_words,
)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: list[frozenset], threshold: float
) -> dict[tuple[int, int], int]:
    exact_threshold = Fraction(str(threshold))
    return {
        (a, b): len(left & right)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if left and len(left & right) >= exact_threshold * len(left | right)
    }


def component_ids(sets: list[frozenset], threshold: float) -> list[int]:
    components = connected_components(brute_force_similar_pairs(sets, threshold))
    return [min(components.get(doc_id, [doc_id])) for doc_id in range(len(sets))]


def make_word_sequence(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build duplicates, near-threshold clusters, a transitive chain, boilerplate and tiny-vocabulary texts."""
    rng = random.Random(0)
    passage = generate_text(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWORDS",
        "É",
        "é",
        generate_text(2, 30_000),
    ]
    texts.append(replace_random_words(texts[-1], 500, 0))
    texts += [
        replace_random_words(generate_text(3, 120), rng.randint(1, 5), n)
        for n in range(80)
    ]
    texts += [
        replace_random_words(generate_text(10 + n % 20, 90), rng.randint(0, 3), n)
        for n in range(60)
    ]
    texts += [f"{generate_text(100 + n, n)} {passage}" for n in range(1, 50)]
    texts += [make_word_sequence(n, n + 44) for n in range(0, 150, 5)]
    texts += [
        make_word_sequence(1000, 1007),
        make_word_sequence(1000, 1008),
        make_word_sequence(2000, 2078),
        make_word_sequence(2000, 2104),
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(3, 60))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(fragment_shingles=900, hot_rows=10),
        JoinSettings(width=2, threshold=0.6),
    ],
)
def test_components_match_brute_force(spark, texts, settings):
    sets = [shingles(text, settings.width) for text in texts]
    expected = zip(
        range(len(sets)), map(len, sets), component_ids(sets, settings.threshold)
    )
    components = jaccard_components(make_documents_from_texts(spark, texts), settings)
    assert collect_sorted_rows(
        components, "doc_id", "n_shingles", "component_id"
    ) == list(expected)


def test_batched_verification_preserves_components(spark, texts, monkeypatch):
    monkeypatch.setattr(linking, "_LEAST_BUDGET", 1)
    monkeypatch.setattr(linking, "_BUDGET_GROWTH", 2)
    expected = component_ids(list(map(shingles, texts)), 0.75)
    components = jaccard_components(make_documents_from_texts(spark, texts))
    assert collect_sorted_rows(components, "doc_id", "component_id") == list(
        enumerate(expected)
    )


def test_pairs_of_distinct_shingle_sets_match_brute_force(spark, texts):
    members, pairs = jaccard_pairs(make_documents_from_texts(spark, texts))
    node_ids = dict(members.select("doc_id", "node").collect())
    edges = brute_force_similar_pairs(list(map(shingles, texts)), 0.75).items()
    expected = {
        (*sorted((node_ids[a], node_ids[b])), n)
        for (a, b), n in edges
        if node_ids[a] != node_ids[b]
    }
    assert collect_sorted_rows(pairs, "node", "other", "overlap") == sorted(expected)


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    linked_roots = linking.linked_roots

    def linked_roots_spy(postings, verify):
        return linked_roots(
            postings, lambda pairs: pair_counts.append(pairs.count()) or verify(pairs)
        )

    monkeypatch.setattr(linking, "linked_roots", linked_roots_spy)
    texts = [replace_random_words(generate_text(0, 150), 1, n) for n in range(2000)]
    components = jaccard_components(make_documents_from_texts(spark, texts))
    assert collect_sorted_rows(components.groupBy("component_id").count()) == [
        (0, 2000)
    ]
    assert sum(pair_counts) < 10 * len(texts)


def test_duplicates_and_boilerplate_do_not_skew_fragments(spark):
    passage = generate_text(0, 6)
    texts = [generate_text(1, 8)] * 3000 + [
        f"{generate_text(n, 12)} {passage}" for n in range(2, 3000)
    ]
    docs = make_documents_from_texts(spark, texts)
    _, fragments = jaccard_join._plan_fragments(docs, JoinSettings(hot_rows=500))
    batches = docs.toArrow().to_batches(max_chunksize=100)
    segments = pa.Table.from_batches(
        jaccard_join._split_into_segments(5, fragments, batches)
    ).to_pandas()
    fragment_sizes = segments.shingles.map(len).groupby(segments.fragment).sum()
    assert fragment_sizes.max() < 1.5 * fragment_sizes.mean()


def test_deduplication_handles_duplicate_rows_nulls_and_column_collisions(spark):
    a, b, c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (9, replace_random_words(a, 1, 0)),
        (7, b),
        (8, b),
        (None, c),
        (3, None),
        (4, None),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "node", "component_id", "rows", "stays"
    )
    components = jaccard_components(docs)
    expected = [(5, 5), (5, 5), (9, 5), (7, 7), (8, 7), (None, None), (3, 3), (4, 4)]
    assert Counter(
        (row.doc_id, row.component_id) for row in components.collect()
    ) == Counter(expected)
    deduplicated = linking.deduplicate_by_component(docs, components)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [5, 7, None, 3, 4]
    )
