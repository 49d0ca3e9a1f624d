from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from barmart.llm.token_counts import with_token_counts
from barmart.llm.tokenizing import (
    TextEncoder,
    load_encoder_factory,
    no_cuts,
    tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    with_clashing_columns,
)

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]

FRAGMENTS = [*"   \n\n\t.,'aZé1汉😀▁  ́", "'s", "the", "<|endoftext|>"]
tricky_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)


@cache
def whole_text_encoder(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder_with_tiny_batches(name: str) -> TextEncoder:
    return TextEncoder(load_encoder_factory(tokenizer_path(name))(), batch_bytes=16)


def encode_by_words(encoder: TextEncoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.ids(pa.array(texts, pa.string()))
    return pa.LargeListArray.from_arrays(offsets, ids).to_pylist()


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=tricky_texts)
def test_splitting_at_safe_boundaries_preserves_token_ids(name, texts):
    expected = [whole_text_encoder(name)(text) for text in texts]
    assert encode_by_words(encoder_with_tiny_batches(name), texts) == expected


@pytest.mark.parametrize("name", TOKENIZERS)
def test_provided_tokenizers_have_safe_boundaries(name):
    assert load_encoder_factory(tokenizer_path(name))().cuts is not no_cuts


def test_text_is_not_split_when_tokens_span_words(tmp_path):
    vocabulary = {"a": 0, " ": 1, "a ": 2, "a a": 3}
    model = tokenizers.models.BPE(vocabulary, [("a", " "), ("a ", "a")])
    tokenizers.Tokenizer(model).save(path := str(tmp_path / "spanning.json"))
    assert encode_by_words(
        TextEncoder(load_encoder_factory(path)(), batch_bytes=2), ["a a"]
    ) == [[3]]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("barmart.llm.tokenizing._CACHE_BYTES", 2000)
    texts = [generate_text(seed, 300) for seed in range(5)]
    encoder = TextEncoder(
        load_encoder_factory(tokenizer_path(TOKENIZERS[0]))(), batch_bytes=300
    )
    assert encode_by_words(encoder, texts) == list(
        map(whole_text_encoder(TOKENIZERS[0]), texts)
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_match_reference_tokenizer(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "x" * 9_000]
    counts_df = with_token_counts(
        make_documents_from_texts(spark, texts), tokenizer_path(name), batch_bytes=4096
    )
    actual = [
        (row.n_bytes, row.n_tokens) for row in counts_df.orderBy("doc_id").collect()
    ]
    filled_texts = [text or "" for text in texts]
    assert actual == [
        (len(text.encode()), len(whole_text_encoder(name)(text)))
        for text in filled_texts
    ]


def test_token_counts_handle_duplicates_null_ids_and_column_collisions(spark):
    docs = make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a b", None, None)])
    docs = with_clashing_columns(docs, "n_tokens", "n_bytes")
    counts_df = with_token_counts(docs, tokenizer_path(TOKENIZERS[0]))
    assert counts_df.columns == docs.columns
    assert [(row.n_bytes, row.n_tokens) for row in counts_df.collect()] == [(3, 2)] * 3


def test_rejects_unsupported_tokenizer_file_type():
    with pytest.raises(ValueError, match="neither"):
        load_encoder_factory(tokenizer_path("byte_bpe_50k.tiktoken"))
