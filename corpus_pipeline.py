"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage takes (spark, docs, sf_dir) and fits any models it needs on its own input. All stages
except the last return unmodified input rows, including extra columns. Empty input produces empty
output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barmart.llm import language_id, mixing, quality
from barmart.llm.jaccard_join import jaccard_components
from barmart.llm.linking import deduplicate_by_component
from barmart.llm.queries import encode_and_decode, read_documents, plan_default_mix
from barmart.operators.memory import small_transfers
from barmart.session import build_session
from barmart.sources.scratch import materialize_as_parquet


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language seen in `lang`.

    Rows are not dropped just because their `lang` label is null or incorrect.
    """
    return language_id.filter_identified_language(
        docs, language_id.train_language_model(docs)
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Keep all texts with no words."""
    return deduplicate_by_component(docs, jaccard_components(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each row keeps its ID and appears at most twice."""
    return mixing.apply_mix(docs, plan_default_mix(mixing.document_sizes(docs)))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs for every input row, including duplicates. Null text has no tokens.

    The result is materialized here so the encoder gets small batches regardless of session config.
    """
    with small_transfers(spark):
        return materialize_as_parquet(encode_and_decode(docs))


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
