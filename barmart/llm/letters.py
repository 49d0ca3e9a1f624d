"""Text normalization to lowercase letters, the only input the classifiers use."""

import numpy as np
import pyarrow as pa

from barmart.llm.batches import lengths_to_offsets

SEPARATOR = ord(" ")


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lowercased texts, and each text's offset.

    Each run of non-letter characters collapses to one `SEPARATOR`, and every text begins and ends
    with one. A null text, or one without letters, becomes a single separator.
    """
    padded_texts = [f" {text or ''} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded_texts), np.int64))
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    char_map = np.bincount(code_points).astype(np.uint32)
    for code in np.flatnonzero(char_map).tolist():
        char_map[code] = ord(chr(code).lower()[0]) if chr(code).isalpha() else SEPARATOR
    code_points = char_map[code_points]
    keep_mask = code_points != SEPARATOR
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    )
