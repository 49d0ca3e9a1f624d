from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from barmart.llm import rans
from barmart.llm.token_store import read_token_store, write_token_store
from barmart.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_tokenizing import whole_text_encoder

TOKENIZER = "byte_bpe_50k.json"

ROWS = [
    (None, "no id"),
    (-(2**63), "lowest id"),
    *((7 * n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *((1000 + n, generate_text(n, 10 + 9 * n)) for n in range(60)),
    (5000, generate_text(0, 20_000)),
    (6000, "twice"),
    (6000, "twice"),
    *((2**63 - 9 + n, f"high id {n}") for n in range(8)),
]


def skewed_ids(n: int) -> np.ndarray:
    return (np.random.default_rng(n).zipf(1.3, n) % 70_000).astype(np.uint32)


def make_coder(ids: np.ndarray) -> rans.RansCoder:
    return rans.RansCoder(rans.quantize(np.bincount(ids)))


def collect_stored_documents(df) -> list[tuple]:
    rows = sorted(df.collect(), key=lambda row: row.start)
    return [
        (r.doc_id, r.start, r.n_tokens, list(np.frombuffer(r.token_ids, "<u4")))
        for r in rows
    ]


def expected_documents(rows: list[tuple], eos_id: int = 2) -> list[tuple]:
    encoded = [whole_text_encoder(TOKENIZER)(text or "") + [eos_id] for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], start, len(ids), ids) for row, start, ids in zip(rows, starts, encoded)
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "with space"
    docs = with_clashing_columns(
        make_documents_df(spark, ROWS[::-1]), "ids", "shard", "start"
    )
    path = tokenizer_path(TOKENIZER)
    write_token_store(
        docs, str(store_dir), path, 2, shard_tokens=20_000, block_tokens=3_000
    )
    return store_dir


@pytest.mark.parametrize("n", [1, 2, 511, 512, 513, 5_000, 100_001])
def test_block_round_trip_preserves_token_ids(n):
    ids = skewed_ids(n)
    coder = make_coder(ids)
    assert np.array_equal(coder.decode(coder.encode(ids, max_lanes=16)), ids)


def test_single_symbol_block_has_empty_stream():
    ids = np.full(400, 9, np.uint32)
    block = make_coder(ids).encode(ids)
    assert len(block) == 40
    assert np.array_equal(make_coder(ids).decode(block), ids)


def test_compressed_size_is_close_to_entropy():
    ids = skewed_ids(1_000_000)
    probabilities = np.bincount(ids)[ids] / len(ids)
    assert 8 * len(make_coder(ids).encode(ids)) < 1.03 * -np.log2(probabilities).sum()


def test_decoding_from_checkpoint_ignores_later_corruption():
    ids = skewed_ids(20_000)
    coder = make_coder(ids)
    block = bytearray(coder.encode(ids, max_lanes=4))
    block[-100] ^= 1
    assert np.array_equal(coder.decode(block, 5_000, 9_001), ids[5_000:9_001])
    with pytest.raises(rans.CorruptBlockError):
        coder.decode(block)


def test_documents_are_stored_in_doc_id_order(spark, store):
    assert len(list(store.glob("shard-*.rans"))) > 3
    assert collect_stored_documents(
        read_token_store(spark, str(store))
    ) == expected_documents(ROWS)


def test_reads_documents_by_token_offset_range(spark, store):
    expected = [row for row in expected_documents(ROWS) if 4_000 <= row[1] < 15_000]
    assert (
        collect_stored_documents(read_token_store(spark, str(store), 4_000, 15_000))
        == expected
    )


def test_writing_to_existing_store_raises(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, ROWS), str(store), tokenizer_path(TOKENIZER), 2
        )


def test_stores_eos_id_above_uint16_and_rejects_corrupt_shard(spark, tmp_path):
    rows = [(1, generate_text(1, 200))]
    write_token_store(
        make_documents_df(spark, rows), str(tmp_path), tokenizer_path(TOKENIZER), 70_000
    )
    stored = read_token_store(spark, str(tmp_path))
    assert collect_stored_documents(stored) == expected_documents(rows, 70_000)
    shard = tmp_path / "shard-00000.rans"
    shard.write_bytes(shard.read_bytes()[:-4] + b"oops")
    with pytest.raises(PythonException, match="is damaged"):
        read_token_store(spark, str(tmp_path)).collect()
