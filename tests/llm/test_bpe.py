import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from pyspark.errors import PythonException

import corpus_pipeline
from barmart.llm import bpe
from barmart.llm.tokenizing import TextEncoder, tokenizer_path
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_tokenizing import encode_by_words, tricky_texts


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def ranks(request) -> dict[bytes, int]:
    return bpe.read_ranks(tokenizer_path(request.param))


@pytest.fixture(scope="module")
def encoder(ranks) -> TextEncoder:
    return TextEncoder(bpe.build_bpe_encoder(ranks))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_reference_encoder(ranks)


def make_reference_encoder(ranks: dict[bytes, int], pattern: str = bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda texts: [encoding.encode_ordinary(text or "") for text in texts]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(texts=tricky_texts)
def test_token_ids_match_tiktoken(encoder, expected_ids, texts):
    assert encode_by_words(encoder, texts) == expected_ids(texts)


def test_encodes_pieces_within_and_beyond_length_buckets(encoder, expected_ids):
    rng = random.Random(0)
    lengths = [*range(1, 70), 127, 128, 129, 511, 1023, 1024, 1025, 20_000]
    alphabets = "a", "ab", "etaoinsh", "=-", "0123456789", " ", "汉字é"
    texts = [
        "".join(rng.choices(alphabet, k=n)) for n in lengths for alphabet in alphabets
    ]
    assert encode_by_words(encoder, texts) == expected_ids(texts)


@pytest.mark.parametrize("seed", range(5))
def test_supports_shuffled_ranks_and_custom_split_pattern(seed):
    rng = random.Random(seed)
    tokens = {bytes(rng.choices(b"ab ", k=rng.randint(2, 5))) for _ in range(90)}
    tokens = [bytes([byte]) for byte in range(256)] + sorted(tokens)
    ranks = dict(zip(tokens, rng.sample(range(len(tokens)), len(tokens))))
    texts = ["".join(rng.choices("ab ", k=n)) for n in [*range(60), 3000]]
    encoder = TextEncoder(bpe.build_bpe_encoder(ranks, "(.+)"))
    assert encode_by_words(encoder, texts) == make_reference_encoder(ranks, "(.+)")(
        texts
    )


def test_encode_decode_round_trip_preserves_text(spark, ranks, expected_ids):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000)]
    decoded = bpe.with_decoded_bytes(
        bpe.with_token_ids(make_documents_from_texts(spark, texts), ranks), ranks
    )
    rows = sorted(decoded.select("doc_id", "token_ids", "decoded").collect())
    assert [
        np.frombuffer(row.token_ids, "<u4").tolist() for row in rows
    ] == expected_ids(texts)
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]
    assert collect_sorted_rows(
        bpe.with_round_trip(make_documents_from_texts(spark, texts), ranks)
    ) == collect_sorted_rows(decoded)


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, ranks):
    docs = make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a b", None, None)])
    docs = with_clashing_columns(docs, "token_ids", "decoded")
    decoded = bpe.with_decoded_bytes(bpe.with_token_ids(docs, ranks), ranks)
    assert decoded.columns == docs.columns
    assert [row.decoded for row in decoded.collect()] == [b"a b"] * 3


def test_decoding_unknown_token_id_raises(spark):
    encoded = spark.sql("SELECT X'01000000' AS token_ids")
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.with_decoded_bytes(encoded, {b"a": 0, b"c": 2}).collect()


def test_pipeline_limits_encoder_batch_size(spark, monkeypatch):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    monkeypatch.setattr(
        corpus_pipeline,
        "encode_and_decode",
        lambda docs: docs.mapInArrow(measure_batch_sizes, "bytes long"),
    )
    docs = spark.range(800, numPartitions=1).selectExpr(
        "lpad(string(id), 10000, 'x') AS text"
    )
    sizes = [
        row.bytes for row in corpus_pipeline.encode_texts(spark, docs, "").collect()
    ]
    assert sum(sizes) >= 800 * 10_000 and max(sizes) < 2 << 20
