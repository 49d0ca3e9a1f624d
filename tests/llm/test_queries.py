"""Tests for the corpus queries and pipeline on sample data, edge-case rows and empty tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from barmart.llm import queries, statements
from barmart.llm.derivatives import build_derivatives
from barmart.llm.spotsigs import spotsig_components
from barmart.sources.scratch import materialize_as_parquet
from tests.building import make_df, collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    replace_random_words,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_tokenizing import whole_text_encoder

QUERIES = [
    queries.quality_verdicts,
    queries.near_duplicate_components,
    queries.token_counts,
    queries.source_mix,
    queries.language_predictions,
    queries.bpe_round_trip,
    queries.token_store_round_trip,
    queries.toxicity_scores,
]


def run_all(spark, query_fns, data_dir: str) -> dict:
    """Run the queries concurrently, since each uses only one core on small tables."""
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(query_fns, pool.map(lambda f: f(spark, data_dir).toArrow(), query_fns))
        )


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict:
    return run_all(spark, QUERIES, sample_dir)


@pytest.fixture(scope="module")
def beside_documents(results, sample_dir):
    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    docs = docs.merge(labels, how="left").sort_values("doc_id")

    def join_with_documents(query) -> pd.DataFrame:
        assert sorted(results[query]["doc_id"].to_pylist()) == docs.doc_id.tolist()
        return docs.merge(results[query].to_pandas())

    return join_with_documents


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS),
        (queries.quality_verdicts, statements.BASE_QUALITY_STATISTICS),
    ],
    ids=["components", "statistics"],
)
def test_query_matches_reference_sql(results, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(results[query].select(expected.column_names), expected)


def test_token_counts_digests_and_stored_ids_match_reference_tokenizer(
    beside_documents,
):
    counts, round_trip = map(
        beside_documents, (queries.token_counts, queries.bpe_round_trip)
    )
    expected_ids = [
        np.array(whole_text_encoder(queries.TOKENIZER)(text), "<u4")
        for text in counts.text
    ]
    assert (
        counts.n_tokens.tolist()
        == round_trip.n_tokens.tolist()
        == list(map(len, expected_ids))
    )
    assert counts.over_limit.tolist() == [len(ids) > 1024 for ids in expected_ids]
    assert round_trip.ids_sha256.tolist() == [
        hashlib.sha256(ids).hexdigest() for ids in expected_ids
    ]
    encoded_texts = round_trip.text.str.encode("utf-8")
    assert round_trip.decoded_sha256.tolist() == [
        hashlib.sha256(t).hexdigest() for t in encoded_texts
    ]

    stored = beside_documents(queries.token_store_round_trip)
    assert stored.ids_crc32.tolist() == [
        zlib.crc32(ids.tobytes() + b"\2\0\0\0") for ids in expected_ids
    ]
    assert (stored.start + stored.n_tokens).tolist() == (
        counts.n_tokens + 1
    ).cumsum().tolist()


def test_source_mix_meets_targets(beside_documents):
    mixed = beside_documents(queries.source_mix)
    assert mixed["size"].tolist() == [len(split_words(text)) for text in mixed.text]
    by_source = mixed.groupby("source")
    assert by_source.target.max().sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (mixed.taken <= 2 * mixed["size"]).all()


def test_predicts_language_of_held_out_documents(beside_documents):
    predictions = beside_documents(queries.language_predictions)
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.99
    assert not predictions.rejected[predictions.quality == 1].any()


def test_outlier_detection_matches_quality_labels(beside_documents):
    verdicts = beside_documents(queries.quality_verdicts).query(
        "~base_failed & quality >= 0"
    )
    assert verdicts.kept.tolist() == (verdicts.quality == 1).tolist()


def test_flags_held_out_toxic_documents(beside_documents):
    scores = beside_documents(queries.toxicity_scores)
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    flag_rates = scores[scores.held_out].groupby("toxic").predicted.mean()
    assert flag_rates[1] > 0.7 and flag_rates[0] < 0.01


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "crawl").mkdir()
    other_jobs = [
        corpus_pipeline.run,
        lambda spark, _: spotsig_components(make_documents_df(spark, [])),
        lambda spark, data_dir: build_derivatives(
            spark, f"{data_dir}/crawl", f"{data_dir}/derived"
        ),
    ]
    outputs = run_all(spark, other_jobs + QUERIES, str(tmp_path))
    assert {table.num_rows for table in outputs.values()} == {0}


def test_queries_return_one_row_per_edge_case_row(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, ""),
        (None, generate_text(0, 60), None, None),
        (20, generate_text(1, 60)),
    ]
    invalid_utf8 = spark.sql("SELECT 30L, string(X'61FF2062C3'), 'en', 'web'")
    docs = make_documents_df(spark, rows).union(invalid_utf8)
    colliding_columns = (
        "held_out",
        "score",
        "size",
        "start",
        "n_tokens",
        "toxic",
        "Record",
        "a.b",
    )
    with_clashing_columns(docs, *colliding_columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(0, 1), (4, None), (5, 0), (5, 1), (20, 0), (30, 1), (None, 1), (99, 0)]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    expected = Counter(doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id"))
    for output in run_all(spark, QUERIES, str(tmp_path)).values():
        assert Counter(output["doc_id"].to_pylist()) == expected


def test_each_pipeline_stage_outputs_expected_documents(spark):
    valid = [
        (n, generate_text(n, 100), "en", "web" if n % 2 else None) for n in range(60)
    ]
    valid += [
        (None, generate_text(70, 100), None, None),
        (80, generate_text(80, 30_000), "en", "web"),
    ]
    duplicates = [
        (100, replace_random_words(generate_text(0, 100), 1, 0), "en", "web"),
        valid[1],
    ]
    low_quality = [
        (200, " | ".join(split_words(generate_text(99, 100)))),
        (201, generate_text(98, 20)),
    ]
    unknown_language = [
        (300 + n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS[:4], "слово " * 99])
    ]
    docs = make_documents_df(spark, valid + duplicates + low_quality + unknown_language)
    docs = with_clashing_columns(
        docs, "score", "kept", "node", "copies", "token_ids", "row"
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, materialize_as_parquet(
            stage(spark, docs, "unused")
        )
        assert docs.columns == columns
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        )
    assert ids_by_stage["language_id"] == Counter(
        row[0] for row in valid + duplicates + low_quality
    )
    assert ids_by_stage["quality_rules"] == Counter(
        row[0] for row in valid + duplicates
    )
    assert ids_by_stage["near_duplicates"] == Counter(row[0] for row in valid)
    assert set(ids_by_stage["source_mix"].values()) == {1, 2}

    encoded = corpus_pipeline.encode_texts(spark, docs, "unused")
    assert collect_sorted_rows(encoded, "decoded_sha256") == collect_sorted_rows(
        docs.selectExpr("sha2(text, 256)")
    )
