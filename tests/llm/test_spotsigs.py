import random

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from barmart.llm import spotsigs
from barmart.llm.spotsigs import SpotSettings
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    replace_random_words,
    with_clashing_columns,
)
from tests.llm.test_jaccard_join import component_ids


def plain_signatures(
    text: str | None, settings: SpotSettings = SpotSettings()
) -> frozenset:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    if not words:
        return frozenset([text] if text else [])
    anchor_positions = [
        i for i, word in enumerate(words) if word in settings.anchors
    ] or range(len(words))

    def build_signature(position: int) -> tuple:
        content_words = [
            word for word in words[position + 1 :] if word not in settings.anchors
        ]
        spaced_words = content_words[settings.spacing - 1 :: settings.spacing]
        return words[position], *spaced_words[: settings.chain_length]

    return frozenset(map(build_signature, anchor_positions))


def compute_similarities(
    spark, pairs, settings=SpotSettings(), at_least=0.0
) -> list[float | None]:
    texts = spark.createDataFrame(pairs, "a string, b string")
    signatures = texts.select(
        *(spotsigs.spot_signatures(name, settings).alias(name) for name in "ab")
    )
    return [
        value
        for (value,) in signatures.select(
            spotsigs.jaccard_similarity(*signatures, at_least)
        ).collect()
    ]


@pytest.mark.parametrize(
    "settings", [SpotSettings(), SpotSettings(("the", "of"), 3, 2)]
)
def test_jaccard_similarity_matches_reference(spark, settings):
    pairs = [
        (generate_text(n, 20 * n), replace_random_words(generate_text(n, 20 * n), n, n))
        for n in range(1, 20)
    ]
    pairs += [(a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS]
    sets = [[plain_signatures(text, settings) for text in pair] for pair in pairs]
    expected = [len(a & b) / len(a | b) if a | b else 1 for a, b in sets]
    assert compute_similarities(spark, pairs, settings) == pytest.approx(expected)


def test_fingerprint_ignores_navigation_menus_case_and_punctuation(spark):
    article = "The mayor opened a new bridge, and the crowd cheered loudly."
    texts = [
        article,
        f"Home | News | Sports\n{article.upper()}!\nImprint | Login",
        article[9:],
    ]
    signatures = spotsigs.spot_signatures("text")
    fingerprints = collect_sorted_rows(
        make_documents_from_texts(spark, texts).select(
            "doc_id", spotsigs.fingerprint(signatures)
        )
    )
    assert fingerprints[0][1] == fingerprints[1][1] != fingerprints[2][1]


def test_long_texts_are_not_truncated(spark):
    text = generate_text(0, 300_000)
    (similarity,) = compute_similarities(
        spark, [(f"{text} the first ending", f"{text} the other ending")]
    )
    assert 0.999 < similarity < 1


def test_length_filter_skips_sets_of_very_different_sizes(spark):
    pairs = [
        (generate_text(0, 100), generate_text(0, 300)),
        (generate_text(0, 100), generate_text(0, 100)),
    ]
    assert compute_similarities(spark, pairs, at_least=0.75) == [None, 1.0]


@pytest.mark.parametrize("threshold", [0.3, 0.75, 1.0])
def test_compatible_lengths_fall_in_same_or_adjacent_partitions(spark, threshold):
    max_match_length = floor(col("id") / threshold)
    partition, max_partition = (
        spotsigs.length_partition(n, threshold) for n in (col("id"), max_match_length)
    )
    assert (
        spark.range(1, 200_000).select(F.max(max_partition - partition)).first()[0] <= 1
    )


def test_components_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        replace_random_words(generate_text(n % 12, 150), rng.randint(0, 14), n)
        for n in range(120)
    ]
    texts += [
        generate_text(50, length) for length in range(40, 300, 15)
    ] + EDGE_CASE_TEXTS * 2
    sets = list(map(plain_signatures, texts))
    expected = list(zip(range(len(sets)), map(len, sets), component_ids(sets, 0.75)))
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "signatures", "size", "node"
    )
    actual = collect_sorted_rows(
        spotsigs.spotsig_components(docs), "doc_id", "n_signatures", "component_id"
    )
    assert actual == [(None, *expected[0][1:]), expected[0], *expected]
