"""Build sets of shingles (word n-grams) for a batch of texts, as 64-bit hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barmart.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    splitmix64,
    segment_sum,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct `shingles`, concatenated into one flat array.

    Per text, `sizes` holds the set size and `nodes` a hash that is the same for identical sets.
    """

    shingles: np.ndarray
    sizes: np.ndarray
    nodes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build word shingles after lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than `width` words yields one shingle; a text with no words yields none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    n_words = pc.list_value_length(words).fill_null(0).to_numpy()
    # Zero-pad each text so that a short text's window does not extend into the next text.
    pad_positions = np.repeat(lengths_to_offsets(n_words)[1:], width)
    padded = np.insert(hash_strings(words.flatten()), pad_positions, 0)
    window_hashes = padded[:-width].copy()
    for shift in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[shift : shift - width]

    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    offsets = lengths_to_offsets(n_windows)
    n_skipped = np.repeat(
        lengths_to_offsets(n_words + width)[:-1] - offsets[:-1], n_windows
    )
    shingles = splitmix64(window_hashes[np.arange(offsets[-1]) + n_skipped])
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = np.ones(len(shingles) + 1, bool)
    distinct_mask[1:-1] = shingles[1:] != shingles[:-1]
    distinct_mask[offsets] = True
    shingles = shingles[distinct_mask[:-1]]
    offsets = lengths_to_offsets(distinct_mask)[offsets]
    return ShingleSets(
        shingles, np.diff(offsets), segment_sum(shingles, offsets).view(np.int64)
    )
