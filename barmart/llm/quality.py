"""Filter out documents whose statistics are outliers for their language and source."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barmart.llm.columns import WORD_PATTERN, bind, null_to_empty, split_words
from barmart.llm.mcd import McdSettings, with_robust_distance
from barmart.operators.skew import broadcast_if_small
from barmart.sources.scratch import materialize_as_parquet

_WINDOW_WORDS = 3

# Variance-stabilized features, each mapped to its scale: the variation that ordinary prose
# shows without any loss of quality.
_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_non_letters / word_chars)": 0.07,
    "sqrt(n_capitals / word_chars)": 0.07,
}


class QualitySettings(NamedTuple):
    """Thresholds for the base rules and for outlier detection by robust distance.

    Normally distributed features exceed a distance of 7 with probability below 1e-7.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 7.0
    estimation: McdSettings = McdSettings()


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text. All counts are zero for null text.

    The fields are `n_words` and their total length `word_chars`; `n_symbols` (any of `#*$%&|<>`);
    `n_lines` (non-blank lines) and `n_dup_lines` (those duplicating an earlier line);
    `n_repeat_words` (words in repeated trigrams); and the words' `n_non_letters` and `n_capitals`.
    """
    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Strip lowercase letters and whitespace once, so the character counts scan a short string.
    stripped = regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")

    def compute_counts(parts: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return length(regexp_replace(parts["marked"], f"[^{char_class}]+", ""))

        counts = {
            "n_words": size(parts["words"]),
            "word_chars": length(concat_ws("", parts["words"])),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_lines": size(parts["lines"]),
            "n_dup_lines": size(parts["lines"]) - size(array_distinct(parts["lines"])),
            "n_repeat_words": bind(parts["words"], _count_repeated_words),
            "n_non_letters": length(parts["marked"]) - count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    parts = struct(
        split_words(text).alias("words"), lines.alias("lines"), stripped.alias("marked")
    )
    return bind(parts, compute_counts)


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, statistics, `base_failed`, `distance` and `kept` per row.

    Texts with too few words (including null or empty texts) or too many repeated words fail the
    base rules and get no distance. The rest are deduplicated to fit a minimum covariance
    determinant estimate per language and source, with null as its own group. They are kept unless
    their Mahalanobis distance exceeds the threshold. Texts are read once and never shuffled.
    """
    return _score_documents(docs, settings).drop("row_hash")


def filter_by_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the input rows that `evaluate_quality` marks as kept, unchanged."""
    scored = _score_documents(docs, settings)
    rejected = broadcast_if_small(
        scored.filter("NOT kept").select("doc_id", "row_hash")
    )
    same_id = docs["doc_id"].eqNullSafe(rejected["doc_id"])
    return docs.join(
        rejected, same_id & (_row_hash(docs) == rejected["row_hash"]), "left_anti"
    )


def _row_hash(docs: DataFrame) -> Column:
    """Hash the row's content to distinguish rows with duplicate or null ids."""
    return xxhash64(docs["text"], docs["lang"], docs["lang"].isNull(), docs["source"])


def _score_documents(docs: DataFrame, settings: QualitySettings) -> DataFrame:
    base_failed = expr(
        f"n_words < {max(settings.min_words, 1)}"
        f" OR 100 * n_repeat_words > {settings.max_repeat_percent} * n_words"
    )
    vector = array(*(expr(feature) / scale for feature, scale in _FEATURES.items()))
    keys = "doc_id", "lang", "source"
    stats = materialize_as_parquet(
        docs.select(
            *keys,
            _row_hash(docs).alias("row_hash"),
            text_statistics("text").alias("of"),
        )
        .select(*keys, "row_hash", "of.*")
        .withColumns({"base_failed": base_failed, "vector": when(~base_failed, vector)})
    )
    scored = with_robust_distance(
        stats, ["lang", "source"], len(_FEATURES), settings.estimation
    )
    is_kept = ~col("base_failed") & (col("distance") <= settings.max_distance)
    return scored.withColumn("kept", is_kept).drop("vector")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the n-grams' 64-bit hashes makes duplicates adjacent, regardless of text length.
    """
    first_words = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))

    def hash_ngram(word: Column, pos: Column) -> Column:
        next_words = (words[pos + offset] for offset in range(1, _WINDOW_WORDS))
        return struct(xxhash64(word, *next_words).alias("hash"), pos.alias("at"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(ngrams, i + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(ngrams, is_duplicate)["at"])

    def count_covered(starts: Column) -> Column:
        # The first n-gram has no predecessor, and `least` ignores the resulting null.
        increments = transform(
            starts, lambda pos, i: least(pos - get(starts, i - 1), lit(_WINDOW_WORDS))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return bind(
        bind(sort_array(transform(first_words, hash_ngram)), find_repeat_starts),
        count_covered,
    )
