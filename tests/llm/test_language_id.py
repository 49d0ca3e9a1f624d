import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barmart.llm import language_id
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on three languages, including mislabeled, unlabeled and unusable texts."""
    rows = [
        (generate_text(n, 20 + n, lang), lang) for lang in LANGUAGES for n in range(150)
    ]
    rows += [(generate_text(900 + n, 80, "en"), "de") for n in range(4)]
    rows += [(generate_text(0, 80, "es"), None), (None, "xx"), ("1234", "xx")]
    docs = make_documents_df(spark, [(n, *row) for n, row in enumerate(rows)])
    return language_id.train_language_model(docs, sample_per_language=120)


def predict_languages(spark, model, texts) -> list:
    return (
        language_id.with_language(make_documents_from_texts(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert Counter(model.languages).keys() == LANGUAGES.keys()
    assert min(Counter(model.languages).values()) > 1
    assert np.linalg.norm(model.centroids, axis=1) == pytest.approx(1, abs=1e-4)


def test_classifies_and_accepts_unseen_texts_of_varying_length(spark, model):
    lengths = [*range(4, 40), 300, 100_000]
    cases = [
        (generate_text(1000 + n, n, lang), lang) for lang in LANGUAGES for n in lengths
    ]
    predictions = predict_languages(spark, model, [text for text, _ in cases])
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases]
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)


def test_unknown_scripts_and_random_letters_are_rejected_but_get_a_prediction(
    spark, model
):
    rng = random.Random(0)
    alphabets = (
        "абвгдежзиклмнопрст  ",
        "汉字没有空格的一是不了人",
        "abcdefghijklmnopqrstuvwxyz",
    )
    predictions = predict_languages(
        spark, model, ["".join(rng.choices(alphabet, k=600)) for alphabet in alphabets]
    )
    assert [(row.rejected, row.lang_pred in LANGUAGES) for row in predictions] == [
        (True, True)
    ] * 3


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    texts = [*EDGE_CASE_TEXTS, "123 !!! 😀", "a"]
    for text, row in zip(texts, predict_languages(spark, model, texts)):
        is_undetermined = (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        assert is_undetermined != any(map(str.isalpha, text or "")) and not math.isnan(
            row.score
        )


def test_ngram_counts_do_not_cross_document_boundaries():
    texts = ["Ab, ab!", None, "b", "", "Éa"]
    counts = language_id._count_ngrams(pa.array(texts))
    actual = [sorted(row) for row in np.split(counts.values, counts.offsets[1:-1])]
    normalized = [" ab ab ", " ", " b ", " ", " éa "]
    ngrams = [
        [t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)]
        for t in normalized
    ]
    assert actual == [sorted(Counter(doc_ngrams).values()) for doc_ngrams in ngrams]


def test_preserves_duplicate_rows_null_ids_and_colliding_columns(spark, model):
    text = generate_text(5000, 60, "de")
    docs = make_documents_df(
        spark, [(1, text), (1, text), (None, text, None, None), (2, None)]
    )
    docs = with_clashing_columns(docs, "score", "rejected", "record", "row", "draw")
    expected = collect_sorted_rows(docs.filter("text IS NOT NULL"))
    assert (
        collect_sorted_rows(language_id.filter_identified_language(docs, model))
        == expected
    )
    assert language_id.with_language(docs, model).columns == [
        *docs.columns,
        "lang_pred",
    ]


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = make_documents_df(spark, [(1, generate_text(0, 50), None)])
    predictions = language_id.with_language(
        docs, language_id.train_language_model(docs)
    )
    assert collect_sorted_rows(predictions, "lang_pred", "score", "rejected") == [
        ("und", 0, True)
    ]
