import random

import numpy as np
import pytest

from barmart.llm.toxicity import TrainingSettings, train_toxicity_model, with_toxicity
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    with_clashing_columns,
    split_words,
)

# These insults and group names are fictional.
INSULTS = ["grubnik", "snorvel", "plomax"]
GROUPS = ["Zandorians", "Quellites", "Vombats"]


def generate_text_with_terms(seed: int, terms: list[str], n_words: int = 40) -> str:
    rng = random.Random(seed)
    words = split_words(generate_text(seed, n_words))
    for term in terms:
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


def train(spark, examples: list[tuple[str, int | None]], **settings):
    texts, labels = zip(*examples)
    labels_df = make_df(spark, "doc_id long, toxic int", enumerate(labels))
    return train_toxicity_model(
        make_documents_from_texts(spark, list(texts)),
        labels_df,
        TrainingSettings(**settings),
    )


def score_texts(spark, model, texts) -> np.ndarray:
    scored_df = with_toxicity(make_documents_from_texts(spark, texts), model)
    return np.array(
        [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    )


def insulting(seed: int) -> tuple[str, int]:
    is_toxic = seed % 7 == 0
    return generate_text_with_terms(seed, [INSULTS[seed % 3]] * is_toxic), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data with missing labels and hundreds of near-duplicates of a toxic text."""
    near_duplicates = [
        (f"{generate_text_with_terms(-1, INSULTS[:1], 150)} edit{'x' * n}", 1)
        for n in range(300)
    ]
    return train(
        spark,
        [*map(insulting, range(700)), *near_duplicates, (None, 0), (INSULTS[0], None)],
    )


def test_classifies_unseen_texts(spark, model):
    texts, labels = zip(*map(insulting, range(1000, 1400)))
    assert list(score_texts(spark, model, texts) >= 0.7) == list(labels)


def test_benign_words_from_duplicated_toxic_text_score_low(spark, model):
    assert score_texts(spark, model, [generate_text_with_terms(-1, [], 150)]) < 0.3


def test_detects_insults_regardless_of_case_inflection_or_position(spark, model):
    long_text = "plain words here. " * 100_000
    scores = score_texts(
        spark, model, ["GRUBNIK!!", "you snorvels", f"{long_text} plomax", long_text]
    )
    assert list(scores >= 0.7) == [True, True, True, False]


def test_learns_term_interactions_that_a_linear_model_cannot(spark):
    def make_example(seed: int) -> tuple[str, int]:
        """Build an example that is toxic if it has a group plus an insult or "no", but not both."""
        insult = INSULTS[seed % 3]
        group = GROUPS[seed // 3 % 3]
        cases = [([insult, group], 1), ([group, "no"], 1), ([insult, group, "no"], 0)]
        cases += [([insult], 0), ([group], 0), (["no"], 0), *[([], 0)] * 5]
        terms, label = cases[seed % len(cases)]
        return generate_text_with_terms(seed, terms), label

    train_examples = list(map(make_example, range(3000)))
    texts, labels = zip(*map(make_example, range(5000, 5440)))

    def compute_accuracy(n_factors: int) -> float:
        scores = score_texts(
            spark, train(spark, train_examples, n_factors=n_factors), texts
        )
        return np.mean((scores >= 0.7) == labels)

    assert compute_accuracy(n_factors=8) > 0.99
    assert compute_accuracy(n_factors=0) < 0.92


def test_edge_case_rows_score_low_and_colliding_columns_are_replaced(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "a", None, None)]
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "score", "toxic", "key"
    )
    scored_df = with_toxicity(docs, model)
    assert scored_df.columns == docs.columns
    assert [
        0 < score < 0.3 for (score,) in collect_sorted_rows(scored_df, "score")
    ] == [True] * len(rows)


@pytest.mark.parametrize("label, expected", [(None, 0.5), (0, 1 / 22), (1, 21 / 22)])
def test_constant_labels_yield_smoothed_base_rate(spark, label, expected):
    model = train(
        spark, [(generate_text(n, 30), label) for n in range(20)], max_examples=8
    )
    assert score_texts(spark, model, ["anything", None]) == pytest.approx(expected)
