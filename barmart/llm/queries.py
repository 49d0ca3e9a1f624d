"""Predefined queries over the documents in a data directory. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from barmart.llm import bpe, language_id, mixing, token_store, toxicity
from barmart.llm.jaccard_join import jaccard_components
from barmart.llm.quality import evaluate_quality
from barmart.llm.token_counts import with_token_counts
from barmart.llm.tokenizing import tokenizer_path
from barmart.sources.inputs import input_path
from barmart.sources.scratch import scratch_folder

TOKENIZER = "byte_bpe_50k.json"
MERGE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024
EOS_TOKEN_ID = 2

SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_EPOCHS = 1.5
MAX_EPOCHS = 2

TOXICITY_THRESHOLD = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = with_token_counts(
        read_documents(spark, data_dir), tokenizer_path(TOKENIZER)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix."""
    sizes = mixing.document_sizes(read_documents(spark, data_dir))
    return mixing.with_copy_counts(sizes, plan_default_mix(sizes)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    components = jaccard_components(read_documents(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = language_id.train_language_model(docs.filter("NOT held_out"))
    predictions = language_id.with_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    return encode_and_decode(read_documents(spark, data_dir)).drop("token_ids")


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read them back and summarize each one."""
    location = scratch_folder(spark, "tokens")
    docs = read_documents(spark, data_dir)
    token_store.write_token_store(
        docs, location, tokenizer_path(TOKENIZER), EOS_TOKEN_ID
    )
    stored = token_store.read_token_store(spark, location)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and outlier test."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = evaluate_quality(read_documents(spark, data_dir))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    labels = spark.read.parquet(input_path(data_dir, "labels")).filter(~held_out)
    scored = toxicity.with_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def plan_default_mix(sizes: DataFrame) -> DataFrame:
    """Plan a 1.5-epoch mix with source weights 5, 2 and 1, capped at two epochs per source."""
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(sizes, weights, TOTAL_EPOCHS, MAX_EPOCHS)


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each row's `token_ids`, token count, and digests of the ids and decoded bytes."""
    ranks = bpe.read_ranks(tokenizer_path(MERGE_RANKS))
    return bpe.with_round_trip(docs, ranks).selectExpr(
        "doc_id",
        "octet_length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
