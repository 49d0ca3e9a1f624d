import random
from collections import Counter

import numpy as np
import pytest

from barmart.llm import quality
from barmart.llm.mcd import with_robust_distance
from barmart.sources.scratch import materialize_as_parquet
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    with_clashing_columns,
    split_words,
)


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
        "x\nx\n x\n\n\nx\r\nx",
    ]
    texts += ["".join(rng.choices("ab#   \n", k=n)) for n in range(150)] + [
        generate_text(0, 200_000)
    ]
    stats = make_documents_from_texts(spark, texts).select(
        "doc_id", quality.text_statistics("text").alias("of")
    )
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(stats.select("doc_id", "of.*"), "doc_id", *stat_columns)
        == expected
    )


def test_per_group_distances_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    distributions = {
        "a": ([0, 0], [[900, 810], [810, 900]]),
        None: ([500, 100], [[400, 0], [0, 2500]]),
    }
    rows, expected = [("a", None, False)], []
    for name, (mean, covariance) in distributions.items():
        inliers = rng.multivariate_normal(mean, covariance, 4000) - mean
        # In the first group these are multivariate outliers: neither coordinate is extreme alone.
        outliers = rng.normal([70, -70] if name else [200, 0], 8, (1000, 2))
        rows += [(name, (mean + point).tolist(), True) for point in inliers]
        rows += [(name, (mean + point).tolist(), False) for point in outliers]
        expected += np.sqrt(
            np.sum(inliers @ np.linalg.inv(covariance) * inliers, axis=1)
        ).tolist()
    schema = "id int, name string, vector array<double>, in_core boolean"
    vectors = materialize_as_parquet(
        make_df(spark, schema, [(n, *row) for n, row in enumerate(rows)])
    )
    actual = with_robust_distance(vectors, ["name"], 2).orderBy("id").toPandas()

    assert np.isnan(actual.distance[0])
    assert actual.distance[~actual.in_core].min() > 5
    assert np.corrcoef(actual.distance[actual.in_core], expected)[0, 1] > 0.99


def test_filter_drops_low_quality_and_keeps_prose_across_group_sizes(spark):
    def make_low_quality_texts(seed: int, lang: str) -> list[str]:
        words = split_words(generate_text(seed, 200, lang))
        return [
            " | ".join(words),
            "$$$ ".join(words),
            " ".join(words).upper(),
            " ".join(str(7919 * n) for n in range(200)),
            " ".join(words[:10] * 20),
            " ".join(words[:49]),
        ]

    group_sizes = {
        ("en", "web"): 300,
        ("de", "web"): 80,
        ("en", "tiny"): 1,
        (None, None): 40,
    }
    valid, low_quality = [(generate_text(0, 40_000), "en", "web")], [
        (text, "en", "web") for text in EDGE_CASE_TEXTS
    ]
    for (lang, source), size in group_sizes.items():
        valid += [
            (generate_text(n, 50 + 3 * n, lang or "es"), lang, source)
            for n in range(size)
        ]
        low_quality += [
            (text, lang, source) for text in make_low_quality_texts(size, lang or "es")
        ]
    low_quality += [(make_low_quality_texts(0, "de")[0], "de", "web")] * 400
    # Pipe-delimited text is an outlier in other sources but typical of a tabular source.
    valid += [
        ("| ".join(split_words(generate_text(n, 200))), "en", "tables")
        for n in range(150)
    ]

    expected_kept = [(n, *row) for n, row in enumerate(valid)] + [
        (1, *valid[1]),
        (None, *valid[2]),
    ]
    expected_dropped = [(n or None, *row) for n, row in enumerate(low_quality)]
    colliding_columns = "kept", "vector", "group", "row_hash", "n_words", "of"
    docs = with_clashing_columns(
        make_documents_df(spark, expected_kept + expected_dropped), *colliding_columns
    )
    filtered = quality.filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert Counter(collect_sorted_rows(filtered.drop(*colliding_columns))) == Counter(
        expected_kept
    )


def test_identical_texts_are_kept_with_zero_distance(spark):
    verdicts = quality.evaluate_quality(
        make_documents_from_texts(spark, [generate_text(0, 100)] * 5)
    )
    assert (
        collect_sorted_rows(verdicts, "kept", "distance")
        == [(True, pytest.approx(0, abs=1e-6))] * 5
    )
