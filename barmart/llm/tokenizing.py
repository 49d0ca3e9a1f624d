"""Tokenize text word by word, splitting only at boundaries that no vocabulary token spans.

Splitting at these safe boundaries yields the same token IDs as encoding the whole text. This
bounds memory usage for long texts and lets a task encode each distinct word only once.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from barmart.llm.batches import (
    BATCH_BYTES,
    as_strings,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)

_CACHE_BYTES = 80 << 20
_WORDS_PER_CALL = 512
_RUNS_PER_CALL = 16


class Encoder(NamedTuple):
    """The tokenizer interface used by Spark tasks.

    `encode` returns a list of token IDs per word, `cuts` returns the safe boundaries as UTF-8 byte
    offsets, and `prefix` is prepended to every non-empty text.
    """

    encode: Callable[[pa.Array], pa.LargeListArray]
    cuts: Callable[[np.ndarray], np.ndarray]
    n_ids: int
    prefix: str = ""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def load_encoder_factory(path: str) -> Callable[[], Encoder]:
    """Return an encoder factory for a `tokenizers` (.json) or `sentencepiece` (.model) file.

    The file's content is serialized with the factory, so executors do not need a local copy.
    """
    builders = {".json": _build_json_encoder, ".model": _build_sentencepiece_encoder}
    if Path(path).suffix not in builders:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    return partial(builders[Path(path).suffix], Path(path).read_bytes())


def no_cuts(data: np.ndarray) -> np.ndarray:
    """Return no boundaries, so texts are encoded whole. Used when tokens may span words."""
    return np.empty(0, np.int64)


def space_cuts(data: np.ndarray) -> np.ndarray:
    """Return a boundary before each single space between two visible characters."""
    return _find_between_visible_bytes(data, " ")


def byte_level_cuts(data: np.ndarray) -> np.ndarray:
    """Return byte-level boundaries at single spaces, single newlines and word-final `.` or `,`."""
    newlines = _find_between_visible_bytes(data, "\n")
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    lower_case = data[before_punct] | 0x20
    after_letter = before_punct[(lower_case >= ord("a")) & (lower_case <= ord("z"))] + 1
    return np.concatenate([space_cuts(data), newlines, newlines + 1, after_letter])


# Leading bytes of characters that cannot be whitespace: printable ASCII and the UTF-8 ranges
# that contain no Unicode spaces.
_IS_VISIBLE_BYTE = np.zeros(256, bool)
_IS_VISIBLE_BYTE[np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xEF, 0xF0:0xF5]] = True


def _find_between_visible_bytes(data: np.ndarray, character: str) -> np.ndarray:
    previous = np.flatnonzero(data[1:-1] == ord(character))
    positions = previous + 1
    for _ in range(3):
        previous -= (data[previous] & 0xC0) == 0x80
    return positions[
        _IS_VISIBLE_BYTE[data[previous]] & _IS_VISIBLE_BYTE[data[positions + 1]]
    ]


class TextEncoder:
    """Text encoder with a size-bounded cache of token IDs per word."""

    def __init__(self, encoder: Encoder, batch_bytes: int = BATCH_BYTES):
        self._encoder = encoder
        self._batch_bytes = batch_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = to_list_array([])

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its token IDs."""
        lengths = np.zeros(len(texts), np.int64)
        for _, token_counts in self._batches(texts):
            lengths += token_counts
        return lengths

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        lengths = np.zeros(len(texts), np.int64)
        parts = [np.empty(0, np.uint32)]
        for cache_indices, token_counts in self._batches(texts):
            lengths += token_counts
            parts.append(self._ids.take(cache_indices).values.to_numpy())
        return np.concatenate(parts), lengths_to_offsets(lengths)

    def _batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the cache indices and per-text token counts for each batch of words."""
        if self._encoder.prefix:
            prefixed = pc.utf8_replace_slice(texts, 0, 0, self._encoder.prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, text_offsets = flatten_bytes(texts)
        for word_offsets in self._word_offsets(data, text_offsets):
            cache_indices = self._look_up(to_binary_array(data, word_offsets))
            token_offsets = lengths_to_offsets(
                np.diff(self._ids.offsets.to_numpy())[cache_indices]
            )
            first_words = np.searchsorted(word_offsets[:-1], text_offsets)
            yield cache_indices, np.diff(token_offsets[first_words])

    def _word_offsets(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Split the bytes into batches at safe boundaries and yield each batch's word offsets."""
        start, width = 0, self._batch_bytes
        while start < len(data):
            window = data[start : start + width]
            text_ends = text_offsets[
                (text_offsets > start) & (text_offsets <= start + width)
            ]
            boundary = np.zeros(len(window) + 1, bool)
            boundary[0] = boundary[text_ends - start] = boundary[
                self._encoder.cuts(window)
            ] = True
            offsets = start + np.flatnonzero(boundary)
            if len(offsets) == 1:
                width *= 2
                continue
            yield offsets
            start, width = offsets[-1], self._batch_bytes

    def _look_up(self, words: pa.Array) -> np.ndarray:
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        dict_encoded = words.dictionary_encode()
        # Build the hash table on the batch, which is much smaller, and probe it with the cache.
        batch_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = dict_encoded.dictionary.take(cache_misses)
            self._ids = pa.concat_arrays([self._ids, self._encoder.encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices[dict_encoded.indices.to_numpy()]


def cached_encoder_factory(
    spark: SparkSession, make_encoder: Callable[[], Encoder], batch_bytes: int
) -> Callable[[], TextEncoder]:
    """Return a factory that gives tasks in one Python worker a shared encoder and word cache."""
    # A worker runs one task at a time and retains its own copy of a broadcast value between tasks.
    worker_cache = spark.sparkContext.broadcast([])

    def get_or_create_encoder() -> TextEncoder:
        if not worker_cache.value:
            worker_cache.value.append(TextEncoder(make_encoder(), batch_bytes))
        return worker_cache.value[0]

    return get_or_create_encoder


def _build_json_encoder(content: bytes) -> Encoder:
    # Disable tokenizer parallelism, since Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocab_size = tokenizer.get_vocab_size()
    find_boundaries = _select_boundary_finder(tokenizer)
    encode_batch = partial(tokenizer.encode_batch_fast, add_special_tokens=False)

    def encode_separately(words: pa.Array) -> pa.LargeListArray:
        batches = batched(as_strings(words), _WORDS_PER_CALL)
        return to_list_array(
            [encoded.ids for batch in batches for encoded in encode_batch(batch)]
        )

    if find_boundaries is not byte_level_cuts:
        return Encoder(encode_separately, find_boundaries, vocab_size)
    token_sizes = np.array(
        [len(tokenizer.id_to_token(token_id)) for token_id in range(vocab_size)]
    )

    def encode_concatenated(words: pa.Array) -> pa.LargeListArray:
        """Concatenate words where safe, encode, and regroup the IDs by word using token sizes."""
        data, word_offsets = flatten_bytes(words)
        must_split = ~np.isin(word_offsets, find_boundaries(data), kind="table")
        must_split[::_WORDS_PER_CALL] = True
        runs = batched(
            as_strings(to_binary_array(data, word_offsets[must_split])), _RUNS_PER_CALL
        )
        encoded = (encode_batch([batch], is_pretokenized=True)[0].ids for batch in runs)
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        token_offsets = np.searchsorted(
            lengths_to_offsets(token_sizes[ids]), word_offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    return Encoder(encode_concatenated, find_boundaries, vocab_size)


def _select_boundary_finder(
    tokenizer: "tokenizers.Tokenizer",
) -> Callable[[np.ndarray], np.ndarray]:
    """Return the finder for the most granular boundaries at which the tokenizer always splits."""
    pre_tokenizer = tokenizer.pre_tokenizer
    normalizer = tokenizer.normalizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if pre_tokenizer is None or any(
        token.rstrip or " " in token.content for token in added_tokens
    ):
        return no_cuts
    if (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(map(_is_split_safe_token, added_tokens))
    ):
        return byte_level_cuts

    def split(text: str) -> list[str]:
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

    can_split = all(
        split(f"{a} {b}") == split(a) + split(f" {b}") for a in "a1." for b in "a1."
    )
    return space_cuts if can_split else no_cuts


def _is_split_safe_token(token: "tokenizers.AddedToken") -> bool:
    """Return True if an added token matches regardless of context and contains no boundary."""
    needs_context = token.lstrip or token.single_word
    return (
        token.content.isascii()
        and not needs_context
        and not set(token.content) & set(".,\n")
    )


def _build_sentencepiece_encoder(content: bytes) -> Encoder:
    """Build a SentencePiece encoder. It strips each word's leading space; the model re-adds it."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(len(model))))
    spans_words = any("▁" in piece.lstrip("▁") for piece in pieces)
    can_split = not spans_words and model.encode("a b") == model.encode(
        "a"
    ) + model.encode("b")

    def encode(words: pa.Array) -> pa.LargeListArray:
        return to_list_array(
            model.encode([word[1:] for word in as_strings(words)], num_threads=1)
        )

    return Encoder(encode, space_cuts if can_split else no_cuts, len(model), prefix=" ")
