import random
from collections import Counter

import pytest
from pytest import approx

from barmart.llm import mixing
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import make_documents_df, with_clashing_columns

SOURCES = ["B", "a", "b", "é", "\U0001f600", None]


@pytest.fixture(scope="module")
def docs(spark):
    """Build sources of 30 to 9,000 documents, including empty, null and very long texts."""
    rng = random.Random(0)
    sources = [
        s for s, n in zip(SOURCES, [30, 200, 9000, 400, 900, 3000]) for _ in range(n)
    ]
    texts = [
        "word " * rng.randint(0, 40) if rng.random() > 0.02 else None for _ in sources
    ]
    texts[0] = "long " * 50_000
    return make_documents_df(
        spark, [(n, *row) for n, row in enumerate(zip(texts, sources, sources))]
    )


def make_mix_plan(docs, weights: dict, total_epochs=1.5, max_epochs=2, seed=0):
    weights_df = make_df(
        docs.sparkSession, "source string, weight double", weights.items()
    )
    return mixing.plan_mix(
        mixing.document_sizes(docs), weights_df, total_epochs, max_epochs, seed
    )


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(docs):
    weights = mixing.assign_cyclic_weights(mixing.document_sizes(docs), (5, 2, 1))
    assert dict(collect_sorted_rows(weights)) == dict(zip(SOURCES, [5, 2, 1, 5, 2, 1]))


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 45, "c": 100, "d": 145}
    docs = make_documents_df(
        spark, [(n, "w " * n, "en", source) for source, n in sizes.items()]
    )
    plan = make_mix_plan(docs, {"a": 12, "b": 2, "c": 1, "d": 1})
    assert dict(collect_sorted_rows(plan, "source", "target")) == approx(
        {"a": 20, "b": 90, "c": 170, "d": 170}
    )


def test_excludes_sources_without_weight_and_caps_the_rest(spark):
    rows = [
        (1, "w w", "en", "a"),
        (2, "w w", "en", "b"),
        (3, None, "en", "c"),
        (4, "w", "en", "d"),
    ]
    docs = make_documents_df(spark, rows)
    mixed = mixing.with_copy_counts(
        docs, make_mix_plan(docs, {"a": 1, "b": 0, "c": 3, "unseen": 9})
    )
    actual = collect_sorted_rows(mixed, "doc_id", "target", "copies")
    assert actual == [(1, 4, 2), (2, 0, 0), (3, 0, 0), (4, 0, 0)]


def test_each_source_is_within_half_a_document_of_target(docs):
    plan = make_mix_plan(docs, dict(zip(SOURCES, [9, 2, 4, 5, 0.5, 1])))
    mixed = mixing.with_copy_counts(mixing.document_sizes(docs), plan).toPandas()
    by_source = mixed.assign(taken=mixed["size"] * mixed.copies).groupby(
        "source", dropna=False
    )
    assert (by_source.taken.sum() - by_source.target.max()).abs().max() <= 20
    assert by_source.target.max().sum() == approx(1.5 * mixed["size"].sum())
    assert mixed.copies.max() == 2
    assert sorted(by_source.copies.max() - by_source.copies.min()) == [0, 0, 0, 1, 1, 1]


def test_sampling_depends_on_seed_not_partitioning(docs):
    def sample_doc_ids(df, seed: int) -> list[tuple]:
        plan = make_mix_plan(df, dict.fromkeys(SOURCES, 1), seed=seed)
        return collect_sorted_rows(mixing.apply_mix(df, plan), "doc_id")

    assert (
        sample_doc_ids(docs.repartition(5), 0)
        == sample_doc_ids(docs, 0)
        != sample_doc_ids(docs, 1)
    )


def test_preserves_duplicate_rows_null_ids_and_colliding_columns(spark):
    docs = make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "c", None, None)])
    docs = with_clashing_columns(
        docs, "copies", "size", "row", "share", "planned_source", "col"
    )
    mixed = mixing.apply_mix(
        docs, make_mix_plan(docs, {"web": 1, None: 1}, total_epochs=2)
    )
    assert mixed.columns == docs.columns
    assert Counter(collect_sorted_rows(mixed)) == Counter(collect_sorted_rows(docs) * 2)
