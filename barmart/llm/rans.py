"""Static range asymmetric numeral systems (rANS; Duda, 2013) over interleaved lanes.

A block distributes its ids round-robin across lanes, which each have a 64-bit state and share
one stream of 32-bit words. All lanes advance in lockstep. The block layout is little-endian:

    header       "RANS", number of ids (8 bytes), lanes (4), steps between checkpoints (4)
    checkpoints  each: position in the stream (8), CRC-32 of its ids (4), state per lane (8)
    stream       the words in decoding order

Given the frequency table, decoding can start at any checkpoint of any block.
"""

import math
import struct
import zlib

import numpy as np

from barmart.errors import BarmartError
from barmart.llm.batches import lengths_to_offsets

MAX_LANES = 2048
CHECKPOINT_STEPS = 512

_MAGIC = b"RANS"
_HEADER_FORMAT = "<4sQII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_STATE_LOWER_BOUND = 1 << 32


class CorruptBlockError(BarmartError):
    """A stored block of token ids does not match its checksums."""


def quantize(counts: np.ndarray) -> np.ndarray:
    """Scale per-id counts to frequencies summing to a power of two; nonzero counts stay nonzero."""
    seen = counts > 0
    n_seen = int(seen.sum())
    if not n_seen:
        return counts
    total = 1 << max(12, n_seen.bit_length() + 4)
    frequencies = seen + (counts / counts.sum() * (total - n_seen)).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks using a shared frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = lengths_to_offsets(frequencies).astype(np.uint64)
        self._id_in_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )
        self._bits = len(self._id_in_slot).bit_length() - 1

    def encode(self, ids: np.ndarray, max_lanes: int = MAX_LANES) -> bytes:
        """Encode a non-empty array of ids as a block. Every id must have a nonzero frequency."""
        n_lanes = min(max_lanes, math.ceil(len(ids) / CHECKPOINT_STEPS))
        steps = np.pad(ids.astype("<u4"), (0, -len(ids) % n_lanes), "edge").reshape(
            -1, n_lanes
        )
        checkpoints = np.zeros(
            math.ceil(len(steps) / CHECKPOINT_STEPS), _checkpoint_dtype(n_lanes)
        )
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        emitted, n_words = [], 0
        # rANS is last-in, first-out, so encode the ids in reverse order.
        for step in reversed(range(len(steps))):
            frequency = self._frequency.take(steps[step])
            renorm_lanes = np.flatnonzero(states >> (64 - self._bits) >= frequency)
            emitted.append(states[renorm_lanes].astype("<u4"))
            n_words += len(renorm_lanes)
            states[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(states, frequency)
            states = (
                (quotient << self._bits)
                + remainder
                + self._first_slot.take(steps[step])
            )
            if step % CHECKPOINT_STEPS == 0:
                checksum = zlib.crc32(steps[step : step + CHECKPOINT_STEPS])
                checkpoints[step // CHECKPOINT_STEPS] = n_words, checksum, states
        checkpoints["position"] = n_words - checkpoints["position"]
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, len(ids), n_lanes, CHECKPOINT_STEPS
        )
        return header + checkpoints.tobytes() + np.concatenate(emitted[::-1]).tobytes()

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode the ids in [`start`, `stop`), using only the checkpoints that cover that range."""
        magic, n_ids, n_lanes, interval = struct.unpack_from(_HEADER_FORMAT, block)
        if magic != _MAGIC:
            raise CorruptBlockError("not a block of token ids")
        stop = n_ids if stop is None else stop
        segment_size = n_lanes * interval
        n_checkpoints = math.ceil(n_ids / segment_size)
        checkpoints = np.frombuffer(
            block, _checkpoint_dtype(n_lanes), n_checkpoints, _HEADER_BYTES
        )
        stream = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
        segments = []
        for i in range(start // segment_size, math.ceil(stop / segment_size)):
            n_steps = min(interval, math.ceil((n_ids - i * segment_size) / n_lanes))
            segments.append(self._decode_from(checkpoints[i], n_steps, stream))
        return np.concatenate(segments)[start % segment_size :][: stop - start]

    def _decode_from(
        self, checkpoint: np.void, n_steps: int, stream: np.ndarray
    ) -> np.ndarray:
        position = int(checkpoint["position"])
        states = checkpoint["states"]
        steps = np.empty((n_steps, len(states)), "<u4")
        for step in range(n_steps):
            slots = states & ((1 << self._bits) - 1)
            steps[step] = ids = self._id_in_slot.take(slots.view(np.int64))
            states = self._frequency.take(ids) * (states >> self._bits)
            states += slots - self._first_slot.take(ids)
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            words = stream[position : position + len(renorm_lanes)]
            if len(words) < len(renorm_lanes):
                raise CorruptBlockError("a block of token ids ends too early")
            states[renorm_lanes] = states[renorm_lanes] << 32 | words
            position += len(renorm_lanes)
        if zlib.crc32(steps) != checkpoint["checksum"]:
            raise CorruptBlockError("decoded token ids do not match their checksum")
        return steps.ravel()


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u8"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )
