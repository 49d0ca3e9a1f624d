"""Byte-level byte-pair encoding (BPE) and decoding from a file of merge ranks.

Each task pre-tokenizes its unseen words into pieces and buckets them by length. Each bucket is a
padded matrix of token ids, and one vectorized step merges every row's leftmost lowest-rank pair.
"""

import base64
import heapq
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from barmart.llm.batches import (
    as_strings,
    to_binary_array,
    rebatch_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    splitmix64,
)
from barmart.llm.columns import sanitize_utf8, with_struct_fields
from barmart.llm.tokenizing import Encoder, TextEncoder, byte_level_cuts, no_cuts
from barmart.operators.memory import release_memory_after

# Pre-tokenization pattern for byte-level vocabularies, applied before any merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging is quadratic in the width, so pieces beyond the widest bucket use a heap.
_BUCKET_WIDTHS = (0, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)

# Bytes of words per merge batch. Their pieces and matrices use over 50 times as much memory.
_MERGE_BATCH_BYTES = 1 << 18

# Sentinel used both as the padding id and as the rank of an unmergeable pair.
_NO_RANK = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. The rank is also the token id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not rank every single byte")
    return ranks


def with_token_ids(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add `token_ids`: the full text's ids, packed as little-endian unsigned 32-bit integers.

    Each match of `pattern` is encoded independently, with no special tokens. Null or empty text
    produces no ids. Rows are encoded without shuffling or deduplication.
    """

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(_encode(batches, ranks, pattern))

    return docs.withColumn("token_ids", encode(sanitize_utf8("text")))


def with_decoded_bytes(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `decoded`, the bytes decoded from `token_ids`. Null ids decode to empty bytes.

    An out-of-vocabulary id fails the job.
    """
    vocabulary = _build_vocabulary(ranks)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode(rows, vocabulary) for rows in rebatch_by_bytes(batches))

    return encoded.withColumn("decoded", decode("token_ids"))


def with_round_trip(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Fuse `with_token_ids` and `with_decoded_bytes` to use one Python worker per task, not two."""
    vocabulary = _build_vocabulary(ranks)

    @arrow_udf("struct<token_ids: binary, decoded: binary>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in release_memory_after(_encode(batches, ranks, pattern)):
            arrays = [rows, _decode(rows, vocabulary)]
            yield pa.StructArray.from_arrays(arrays, ["token_ids", "decoded"])

    return with_struct_fields(docs, round_trip(sanitize_utf8("text")))


def build_bpe_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Encoder:
    """Build a task-local BPE encoder from the merge ranks."""
    pair_table = _PairRankTable(ranks)
    splitter = regex.compile(pattern)
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)

    def encode_batch(words: pa.Array) -> pa.LargeListArray:
        matches = map(splitter.finditer, as_strings(words))
        word_pieces = [
            [match[0].encode() for match in word_matches] for word_matches in matches
        ]
        pieces = list(chain.from_iterable(word_pieces))
        data, offsets = flatten_bytes(pa.array(pieces, pa.large_binary()))
        # Left-align each piece's ids in its byte range. Pieces in the vocabulary skip merging.
        ids = np.full(len(data) + 1, _NO_RANK, np.int32)
        ids[offsets[:-1]] = piece_ids = np.array(
            [ranks.get(piece, _NO_RANK) for piece in pieces]
        )
        lengths = np.where(piece_ids == _NO_RANK, np.diff(offsets), 0)
        for prev_width, width in pairwise(_BUCKET_WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            mask = np.arange(width) < lengths[bucket, None]
            positions = (offsets[bucket, None] + np.arange(width))[mask]
            matrix = np.full(mask.shape, _NO_RANK, np.int32)
            matrix[mask] = byte_ids[data[positions]]
            ids[positions] = _merge_rows(matrix, pair_table)[mask]
        for piece_idx in np.flatnonzero(lengths > _BUCKET_WIDTHS[-1]):
            merged = _merge_long_piece(pieces[piece_idx], ranks)
            ids[offsets[piece_idx] : offsets[piece_idx] + len(merged)] = merged
        is_token = ids != _NO_RANK
        word_offsets = offsets[
            lengths_to_offsets(np.fromiter(map(len, word_pieces), np.int64))
        ]
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(is_token)[word_offsets], ids[is_token].view("u4")
        )

    def encode(words: pa.Array) -> pa.LargeListArray:
        return pa.concat_arrays(
            [
                encode_batch(batch)
                for batch in rebatch_by_bytes([words], _MERGE_BATCH_BYTES)
            ]
        )

    split_fn = byte_level_cuts if pattern == SPLIT_PATTERN else no_cuts
    return Encoder(encode, split_fn, max(ranks.values()) + 1)


def _encode(
    batches: Iterator[pa.Array], ranks: dict[bytes, int], pattern: str
) -> Iterator[pa.Array]:
    encoder = TextEncoder(build_bpe_encoder(ranks, pattern))
    for texts in rebatch_by_bytes(batches):
        ids, offsets = encoder.ids(texts)
        yield to_binary_array(ids.astype("<u4", copy=False), offsets)


def _build_vocabulary(ranks: dict[bytes, int]) -> pa.Array:
    """Build an array of tokens indexed by id, with nulls for unassigned ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )


def _decode(rows: pa.Array, vocabulary: pa.Array) -> pa.Array:
    packed, offsets = flatten_bytes(rows)
    tokens = vocabulary.take(packed.view("<u4"))
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    decoded, token_offsets = flatten_bytes(tokens)
    return to_binary_array(decoded, token_offsets[offsets // 4])


class _PairRankTable:
    """A linear-probing hash table mapping token id pairs to the rank of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._mask = (4 << len(merges).bit_length()) - 1
        self._keys = np.zeros(self._mask + 1, np.uint64)
        self._ranks = np.full(self._mask + 1, _NO_RANK, np.int32)
        keys, slots = self._hash(left, right)
        while len(keys):
            free = self._ranks[slots] == _NO_RANK
            self._keys[slots[free]] = keys[free]
            placed = free & (self._keys[slots] == keys)
            self._ranks[slots[placed]] = merged[placed]
            keys = keys[~placed]
            merged = merged[~placed]
            slots = (slots[~placed] + 1) & self._mask

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hash(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            probe = slots[pending]
            pending = pending[
                (self._ranks[probe] != _NO_RANK) & (self._keys[probe] != keys[pending])
            ]
            slots[pending] = (slots[pending] + 1) & self._mask
        return self._ranks[slots].reshape(left.shape)

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = splitmix64(left.astype(np.uint64) << 32 | right.astype(np.uint64))
        return keys, (keys & self._mask).astype(np.int64)


def _merge_rows(matrix: np.ndarray, pair_table: _PairRankTable) -> np.ndarray:
    """Apply all BPE merges to every row. Each step drops the finished rows and one column."""
    result = np.full_like(matrix, _NO_RANK)
    rows = np.arange(len(matrix))
    # Pad both sides so that a merged pair always has two neighbours.
    ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_RANK)
    ranks = pair_table.rank(ids[:, :-1], ids[:, 1:])
    while True:
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(rows)), pos]
        active = merged != _NO_RANK
        result[rows[~active], : ids.shape[1] - 2] = ids[~active, 1:-1]
        if not active.any():
            return result
        rows = rows[active]
        pos = pos[active]
        merged = merged[active]
        ids = _drop_column_per_row(ids[active], pos)
        ranks = _drop_column_per_row(ranks[active], pos)
        row_idx = np.arange(len(rows))
        ids[row_idx, pos] = merged
        ranks[row_idx, pos - 1] = pair_table.rank(ids[row_idx, pos - 1], merged)
        ranks[row_idx, pos] = pair_table.rank(merged, ids[row_idx, pos + 1])


def _drop_column_per_row(matrix: np.ndarray, col_idx: np.ndarray) -> np.ndarray:
    """Remove element `col_idx[i]` from each row `i`, shifting later elements left."""
    is_before = np.arange(matrix.shape[1] - 1) < col_idx[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to one long piece, using a heap of pairs ordered by rank and position."""
    end_by_start = {start: start + 1 for start in range(len(piece))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if start is not None and end is not None and piece[start:end] in ranks:
            heapq.heappush(heap, (ranks[piece[start:end]], start, end))

    for start in range(len(piece) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_by_start.get(start)
        if end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start_by_end.get(start), end)
            push_candidate(start, end_by_start.get(end))
    return [ranks[piece[start:end]] for start, end in end_by_start.items()]
