"""Score text toxicity with a factorization machine over hashed terms.

A text's terms are its lowercase words and their stems. The model learns pairwise interactions as
well as per-term weights, since an insult and a group name can each be non-toxic in isolation.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    log1p,
    try_divide,
    when,
    xxhash64,
)

from barmart.llm.batches import (
    rebatch_by_bytes,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
)
from barmart.llm.columns import sanitize_utf8
from barmart.llm.factorization import (
    FactorizationMachine,
    Prior,
    fit_factorization_machine,
)
from barmart.llm.letters import SEPARATOR, normalize_letters
from barmart.llm.shingles import build_shingle_sets
from barmart.sources.scratch import materialize_as_parquet

_STEM_LENGTHS = (4, 5, 6)
_BATCH_BYTES = 1 << 19

# Likelihood-ratio test thresholds. The first corresponds to p = 0.01. At the second (p of about
# 1 in 50,000), a term is considered equally likely to be related or unrelated to the label.
_MIN_LIKELIHOOD_RATIO = 6.63
_BREAK_EVEN_LIKELIHOOD_RATIO = 18.0

_SKETCH_SHINGLES = 8


class TrainingSettings(NamedTuple):
    """Hyperparameters. Training uses up to `max_examples` labelled texts and `max_terms` terms."""

    max_examples: int = 20_000
    max_terms: int = 2048
    n_factors: int = 8
    n_steps: int = 400
    penalty: float = 30.0


class ToxicityModel(NamedTuple):
    """The selected term hashes and the factorization machine that uses them as features."""

    terms: np.ndarray
    machine: FactorizationMachine


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train on the texts in `docs` whose `doc_id` has a non-null `toxic` value in `labels`.

    Examples are sampled by ID hash, with each class capped at half of `max_examples` so that the
    minority class is well represented; the bias term corrects for this. Spark counts their terms
    and selects those most significantly associated with the label. Weakly supported terms are
    regularized toward zero. Strongly supported terms are initialized from their log odds, so they
    contribute even if they never appeared in isolation.

    Exact and near-duplicate texts count once, and an ID with conflicting labels is treated as
    toxic. With no labels every score is 0.5; with a single class it is the smoothed toxic rate.
    """
    sampled_labels, bias_correction = _sample_examples(
        docs, labels, settings.max_examples // 2
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    by_text = labelled.groupBy(sanitize_utf8("text").alias("text"))
    examples = _drop_near_duplicates(by_text.agg(F.max("toxic").alias("toxic")))
    top_terms = _select_top_terms(examples, settings.max_terms)
    terms = top_terms["term"].to_numpy()

    @arrow_udf("array<int>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches, _BATCH_BYTES):
            yield _build_features(*_hash_terms(texts), len(texts), terms)

    table = examples.select(
        "key", "toxic", extract_features("text").alias("features")
    ).toArrow()
    table = table.sort_by("key")
    lr_statistic = top_terms["evidence"].to_numpy()
    prior = Prior(
        weights=top_terms["log_odds"].to_numpy()
        / (1 + np.exp((_BREAK_EVEN_LIKELIHOOD_RATIO - lr_statistic) / 2)),
        penalties=settings.penalty * (_MIN_LIKELIHOOD_RATIO / lr_statistic) ** 3,
    )
    features = table["features"].combine_chunks()
    toxic = table["toxic"].to_numpy()
    model = fit_factorization_machine(
        features, toxic, prior, settings.n_factors, settings.n_steps
    )
    return ToxicityModel(terms, model._replace(bias=model.bias + bias_correction))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole text would be labelled toxic.

    Null and empty texts score the same as texts with no known terms. Scoring needs no shuffle.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches, _BATCH_BYTES):
            features = _build_features(*_hash_terms(texts), len(texts), model.terms)
            yield pa.array(model.machine.probabilities(features))

    return docs.withColumn("score", score(sanitize_utf8("text")))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, per_label: int
) -> tuple[DataFrame, float]:
    """Return a stratified sample of labelled IDs and the log-odds correction for downsampling."""
    doc_labels = materialize_as_parquet(
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(expr("int(toxic <> 0)")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    non_toxic, toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_label)
        for label in (0, 1)
    )
    counts = doc_labels.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    log_downsampling = np.log1p(counts) - np.log1p(np.minimum(counts, per_label))
    return non_toxic.union(toxic), log_downsampling[1] - log_downsampling[0]


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Add a hash `key` to distinct texts and drop near-duplicates.

    A text is dropped if most of its sketch (its smallest shingle hashes) appears in the sketches
    of texts with lower keys. Otherwise, many near-duplicates of one toxic text would make all its
    benign words look toxic.
    """

    @arrow_udf("array<long>")
    def build_sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_bytes(batches):
            shingles, sizes, _ = build_shingle_sets(batch, width=5)
            sets = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), shingles.view(np.int64)
            )
            yield pc.list_slice(sets, 0, _SKETCH_SHINGLES)

    keyed = materialize_as_parquet(texts.withColumn("key", xxhash64("text")))
    seen_before = F.min("key").over(Window.partitionBy("shingle")) < col("key")
    duplicates = (
        keyed.select("key", explode(build_sketch("text")).alias("shingle"))
        .withColumn("seen_before", seen_before)
        .groupBy("key")
        .agg(expr("2 * count_if(seen_before) > count(*) AS is_copy"))
        .filter("is_copy")
    )
    return keyed.join(broadcast(materialize_as_parquet(duplicates)), "key", "left_anti")


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and stem, along with the row index of its text.

    A term's hash is the sum of its (position, letter) hashes, so stems reuse the same prefix sums.
    """
    codes, offsets = normalize_letters(texts)
    separators = np.flatnonzero(codes == SEPARATOR)
    spans = np.diff(separators, append=len(codes))
    positions = np.arange(len(codes)) - np.repeat(separators, spans)
    sums = np.cumsum(splitmix64((positions << 32 | codes).view(np.uint64))).view(
        np.int64
    )
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(separators, offsets))
    )
    # A whole word's hash includes its trailing separator, which distinguishes it from a stem.
    is_word = spans > 1
    term_specs = [
        (is_word, spans[is_word]),
        *((spans > size, size) for size in _STEM_LENGTHS),
    ]
    hashes = [
        sums[separators[mask] + size] - sums[separators[mask]]
        for mask, size in term_specs
    ]
    return np.concatenate(hashes), np.concatenate(
        [rows[mask] for mask, _ in term_specs]
    )


def _build_features(
    hashes: np.ndarray, rows: np.ndarray, n_rows: int, terms: np.ndarray
) -> pa.ListArray:
    """Return each text's distinct feature indices, i.e. the positions of its hashes in `terms`."""
    positions = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    in_vocab = positions >= 0
    keys = np.sort(rows[in_vocab] << 32 | positions[in_vocab])
    keys = keys[run_offsets(keys)[:-1]]
    offsets = lengths_to_offsets(np.bincount(keys >> 32, minlength=n_rows))
    return pa.ListArray.from_arrays(offsets, keys.astype(np.int32))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per batch, both overall and among toxic texts."""
    for batch in batches:
        for label in (0, 1):
            for texts in rebatch_by_bytes(
                [batch["text"].filter(pc.equal(batch["toxic"], label))]
            ):
                hashes, rows = _hash_terms(texts)
                terms = pc.unique(hashes).to_numpy()
                doc_freq = np.bincount(
                    _build_features(hashes, rows, len(texts), terms).values
                )
                yield pa.record_batch(
                    {"term": terms, "holders": doc_freq, "toxic": doc_freq * label}
                )


def _select_top_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Return the top terms by likelihood-ratio statistic (`evidence`), with their `log_odds`."""

    def log_likelihood(n: Column, toxic: Column) -> Column:
        parts = (when(k > 0, k * log(try_divide(k, n))) for k in (toxic, n - toxic))
        return sum(part.otherwise(0) for part in parts)

    n, n_toxic = map(
        lit, examples.selectExpr("count(*)", "count_if(toxic = 1)").first()
    )
    doc_freq, toxic = F.sum("holders"), F.sum("toxic")
    alt_loglik = log_likelihood(doc_freq, toxic) + log_likelihood(
        n - doc_freq, n_toxic - toxic
    )
    lr_statistic = 2 * (alt_loglik - log_likelihood(n, n_toxic))
    base_rate = (n_toxic + 1) / (n + 2)
    log_odds = log1p(toxic / base_rate) - log1p((doc_freq - toxic) / (1 - base_rate))
    return (
        examples.mapInArrow(_count_terms, "term long, holders long, toxic long")
        .groupBy("term")
        .agg(lr_statistic.alias("evidence"), log_odds.alias("log_odds"))
        .filter(col("evidence") >= _MIN_LIKELIHOOD_RATIO)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
