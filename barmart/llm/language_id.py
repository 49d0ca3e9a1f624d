"""Language identification with a nearest-centroid classifier.

Each text is represented as a normalized TF-IDF vector of hashed character n-grams. Each language
has several centroids fitted with spherical k-means, and a text is assigned the language of the
centroid with the highest cosine similarity. The text is rejected if that similarity is too low.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, row_number, struct

from barmart.llm.batches import (
    rebatch_by_bytes,
    lengths_to_offsets,
    run_offsets,
    segment_sum,
)
from barmart.llm.columns import sanitize_utf8, unit_hash, with_struct_fields
from barmart.llm.letters import normalize_letters
from barmart.operators.memory import release_memory_after, small_transfers

UNDETERMINED = "und"

# Limits the size of the model, which is sent to every task: 256 kB per centroid.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 1 << 18

# Floor on relative document frequency, so a rare n-gram's weight does not grow with corpus size.
_IDF_SMOOTHING = 1 / 5000

# Allow a text twice the typical deviation for its length before penalizing it.
_NOISE_ALLOWANCE = 2**2


class LanguageModel(NamedTuple):
    """N-gram `idf` weights, plus the unit vector, language and `noise` of each centroid.

    A typical text of n letters has cosine similarity 1 / sqrt(1 + noise / n) to its centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    noise: np.ndarray


class _SparseVectors(NamedTuple):
    """Sparse vectors in CSR format, with each source text's length in letters and separators."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray


def train_language_model(
    docs: DataFrame, centroids_per_language: int = 4, sample_per_language: int = 1000
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with no language or no letters.

    Inverse document frequencies use all training rows. Each language's centroids are fitted in a
    single task on at most `sample_per_language` full texts, sampled by hash.
    """
    is_valid = col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    sampling_hash = unit_hash("doc_id", "text").alias("draw")
    examples = docs.filter(is_valid).select(
        "lang", sanitize_utf8("text").alias("text"), sampling_hash
    )
    counts = dict(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    with small_transfers(docs.sparkSession):
        idf = _compute_idf(examples, sum(counts.values()))

    def fit_language(sample: pa.Table) -> pa.Table:
        return _fit_centroids(sample.sort_by("draw"), idf, centroids_per_language)

    sample_fractions = [
        (lang, 1.2 * sample_per_language / count) for lang, count in counts.items()
    ]
    sample_fractions = docs.sparkSession.createDataFrame(
        sample_fractions, "lang string, share double"
    )
    clusters = (
        examples.join(broadcast(sample_fractions), "lang")
        .filter("draw < share")
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= sample_per_language)
        .groupBy("lang")
        .applyInArrow(fit_language, "lang string, centroid array<float>, noise double")
        .toArrow()
        .sort_by("lang")
    )
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    return LanguageModel(
        idf, centroids, clusters["lang"].to_pylist(), clusters["noise"].to_numpy()
    )


def with_language(
    docs: DataFrame, model: LanguageModel, min_cosine: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, `score` (cosine similarity to the nearest centroid) and `rejected`.

    Long texts are rejected below `min_cosine`. Short texts are farther from every centroid, so
    their threshold is lowered accordingly. Rejected texts are still assigned the nearest language.

    Null texts, texts without letters, and all texts scored by an empty model are labeled `und`
    with score 0 and rejected. Each row is scored independently on its full text, with no shuffle.
    """
    languages = np.array([UNDETERMINED, *model.languages], object)
    noise = np.append(0.0, _NOISE_ALLOWANCE * model.noise)

    @arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in release_memory_after(rebatch_by_bytes(batches, _BATCH_BYTES)):
            vectors = _apply_tfidf(_count_ngrams(texts), model.idf)
            # Column 0 is the `und` fallback, selected only when no language can be assigned.
            fallback_scores = np.where(vectors.lengths > 1, -1.0, 2.0)
            similarities = np.column_stack(
                [fallback_scores, *_cosine_similarities(vectors, model.centroids)]
            )
            nearest = similarities.argmax(axis=1)
            score = np.where(nearest > 0, similarities.max(axis=1).clip(0, 1), 0)
            threshold = min_cosine / np.sqrt(1 + noise[nearest] / vectors.lengths)
            fields = [languages[nearest], score, (nearest == 0) | (score < threshold)]
            yield pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])

    return with_struct_fields(docs, predict_language(sanitize_utf8("text")))


def filter_identified_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that `with_language` does not reject, unchanged."""
    predictions = with_language(docs.select("text", struct("*").alias("row")), model)
    return predictions.filter("NOT rejected").select("row.*")


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count n-grams by sorting keys that pack the text index (high bits) and hash (low bits)."""
    code_points, offsets = normalize_letters(texts)
    base_keys = np.arange(len(offsets)) << _FEATURE_BITS
    base_keys = base_keys.astype(np.min_scalar_type(base_keys[-1]))
    text_keys = np.repeat(base_keys[:-1], np.diff(offsets))
    keys = np.empty((_MAX_NGRAM_LENGTH, len(code_points)), base_keys.dtype)
    hashes = np.zeros(len(code_points), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(code_points, -shift)) * _HASH_MULTIPLIER
        keys[shift] = text_keys | hashes >> (32 - _FEATURE_BITS)
        # N-grams that run past the end of their text get a sentinel key that sorts last.
        invalid_starts = offsets[1:, None] - np.arange(1, shift + 1)
        keys[shift, invalid_starts.clip(0)] = base_keys[-1]
    keys = np.sort(keys, axis=None)
    key_offsets = run_offsets(keys[: np.searchsorted(keys, base_keys[-1])])
    unique_keys = keys[key_offsets[:-1]]
    features = (unique_keys % _N_FEATURES).astype(np.int64)
    row_offsets = np.searchsorted(unique_keys, base_keys)
    return _SparseVectors(row_offsets, features, np.diff(key_offsets), np.diff(offsets))


def _apply_tfidf(counts: _SparseVectors, idf: np.ndarray) -> _SparseVectors:
    values = counts.values.astype(np.float32) * idf[counts.features]
    norms = np.sqrt(segment_sum(values**2, counts.offsets))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def _cosine_similarities(
    vectors: _SparseVectors, centroids: np.ndarray
) -> list[np.ndarray]:
    """Return each centroid's cosine similarity to every vector."""
    products = (centroid[vectors.features] * vectors.values for centroid in centroids)
    return [segment_sum(product, vectors.offsets) for product in products]


def _compute_idf(examples: DataFrame, n_examples: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_N_FEATURES, np.int64)
        for texts in rebatch_by_bytes(
            (batch["text"] for batch in batches), _BATCH_BYTES
        ):
            doc_freqs += np.bincount(
                _count_ngrams(texts).features, minlength=_N_FEATURES
            )
        seen_features = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"feature": seen_features, "holders": doc_freqs[seen_features]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["holders"].to_numpy(), _N_FEATURES
    )
    return (1 - np.log((1 + doc_freqs) / (1 + n_examples) + _IDF_SMOOTHING)).astype(
        np.float32
    )


def _fit_centroids(sample: pa.Table, idf: np.ndarray, n_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's distinct texts until convergence.

    Clusters much smaller than average are dropped: they collect junk or mislabeled texts, and
    their centroids would match similar texts from other languages.
    """
    batches = rebatch_by_bytes([sample["text"].unique()], _BATCH_BYTES)
    offsets, *other_fields = zip(
        *(_apply_tfidf(_count_ngrams(texts), idf) for texts in batches)
    )
    sizes = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
    vectors = _SparseVectors(
        lengths_to_offsets(sizes), *map(np.concatenate, other_fields)
    )

    labels = np.arange(len(sizes)) % n_centroids
    previous_score = 0.0
    while True:
        flat_indices = np.repeat(labels, sizes) * _N_FEATURES + vectors.features
        sums = np.bincount(flat_indices, vectors.values, n_centroids * _N_FEATURES)
        meets_min_size = (
            np.bincount(labels, minlength=n_centroids) * n_centroids >= len(labels) / 3
        )
        sums = sums.reshape(n_centroids, -1)[meets_min_size].astype(np.float32)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        similarities = np.column_stack(_cosine_similarities(vectors, centroids))
        labels = similarities.argmax(axis=1)
        best_scores = similarities.max(axis=1)
        if best_scores.mean() < previous_score + 1e-4:
            break
        previous_score = best_scores.mean()
    noise = max(0.0, np.median(vectors.lengths * (best_scores**-2.0 - 1)))
    common_fields = {"lang": sample["lang"][0].as_py(), "noise": noise}
    return pa.Table.from_pylist(
        [{**common_fields, "centroid": centroid} for centroid in centroids]
    )
