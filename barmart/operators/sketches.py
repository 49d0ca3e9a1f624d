"""Locality-sensitive hashing (LSH) sketches for finding similar return series; see `correlation`.

The calendar is split into segments, and each series is mean-centered per segment. Random
hyperplane signatures (SimHash; Charikar, 2002) then estimate the similarity of two series within
a segment, independently of the rest of their histories.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from barmart.operators.packing import align_to_calendar

SCHEMA = "ticker string, buckets array<bigint>, sketch binary"

# Approximate correlation between unrelated securities due to shared market exposure.
_TYPICAL_CORRELATION = 0.25

# A pair with the minimum overlap shares at least two full segments. At the correlation threshold,
# each segment has this false negative rate.
_SEGMENTS_IN_OVERLAP = 3
_MISS_PER_SEGMENT = 0.05

_MIN_BUCKET_BITS = 4
_SKETCH_BITS = 192

# A pair remains a candidate if its estimated correlation is at most this far below the threshold.
_ESTIMATE_MARGIN = 0.18

_SEGMENT_DTYPE = np.dtype(
    [("days", "u2"), ("norm", "f4"), ("sides", "u1", (_SKETCH_BITS // 8,))]
)


class LshLayout(NamedTuple):
    """Segments of `width` calendar days, each hashed into `bands` bands of `bits` hyperplanes."""

    segments: list[int]
    width: int
    bits: int
    bands: int

    def sketch_bytes(self) -> int:
        return len(self.segments) * _SEGMENT_DTYPE.itemsize


def plan_layout(
    calendar: np.ndarray,
    min_days: int,
    threshold: float,
    num_tickers: int,
    bucket_size: int,
) -> LshLayout:
    """Choose enough bits to keep buckets small, then enough bands to maintain recall at any scale."""

    def collision_probability(cosine: float) -> float:
        return 1 - math.acos(cosine) / math.pi

    width = 7 * max(1, min_days // (5 * _SEGMENTS_IN_OVERLAP))
    bucket_fraction = bucket_size / max(num_tickers, 1)
    bits = max(
        math.ceil(
            math.log(bucket_fraction, collision_probability(_TYPICAL_CORRELATION))
        ),
        _MIN_BUCKET_BITS,
    )
    miss_per_band = max(1 - collision_probability(threshold) ** bits, _MISS_PER_SEGMENT)
    bands = math.ceil(math.log(_MISS_PER_SEGMENT, miss_per_band))
    return LshLayout(np.unique(calendar // width).tolist(), width, bits, bands)


def compute_signatures(batch: pd.DataFrame, layout: LshLayout) -> pd.DataFrame:
    """Compute each series' sketch, and its LSH buckets for every segment with nonzero variance."""
    calendar = np.unique(np.concatenate(batch["day"].to_list()))
    returns = align_to_calendar(batch["day"], batch["daily_return"], calendar)
    # Seeding by day gives every task the same hyperplanes without broadcasting them.
    num_planes = _SKETCH_BITS + layout.bands * layout.bits
    seeds = calendar.astype(np.uint32)
    planes = np.array(
        [np.random.default_rng(seed).standard_normal(num_planes) for seed in seeds]
    )
    sketches = np.zeros((len(batch), len(layout.segments)), _SEGMENT_DTYPE)
    buckets = np.zeros((*sketches.shape, layout.bands), np.int64)
    for idx, segment in enumerate(layout.segments):
        in_segment = calendar // layout.width == segment
        segment_returns = np.ma.masked_invalid(returns[:, in_segment])
        means = segment_returns.filled(0).sum(axis=1) / np.maximum(
            segment_returns.count(axis=1), 1
        )
        centered = (segment_returns - means[:, None]).filled(0)
        sketch_bits, band_bits = np.split(
            centered @ planes[in_segment] > 0, [_SKETCH_BITS], axis=1
        )
        sketches["days"][:, idx] = segment_returns.count(axis=1)
        sketches["norm"][:, idx] = np.linalg.norm(centered, axis=1)
        sketches["sides"][:, idx] = np.packbits(sketch_bits, axis=1)
        hashes = band_bits.reshape(len(batch), layout.bands, -1) @ (
            1 << np.arange(layout.bits)
        )
        buckets[:, idx] = hashes + (
            idx * layout.bands + np.arange(layout.bands) << layout.bits
        )
    return pd.DataFrame(
        {
            "ticker": batch["ticker"],
            "buckets": [
                ids[has_variance].ravel()
                for ids, has_variance in zip(buckets, sketches["norm"] > 0)
            ],
            "sketch": [sketch.tobytes() for sketch in sketches],
        }
    )


def find_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Find pairs that may reach the threshold, skipping those already compared (equal `met_in`)."""
    tile = tile.sort_by("ticker")
    rows, columns = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("in_rows", "in_columns")
    )
    sketches = np.frombuffer(
        b"".join(tile["sketch"].to_pylist()), _SEGMENT_DTYPE
    ).reshape(len(tile), -1)
    previous_group = tile["met_in"].to_numpy()
    is_candidate = (
        _estimate_correlations(sketches[rows], sketches[columns])
        >= threshold - _ESTIMATE_MARGIN
    )
    is_candidate &= previous_group[rows, None] != previous_group[columns]
    row, column = np.nonzero(
        np.triu(is_candidate, 1) if np.array_equal(rows, columns) else is_candidate
    )
    a = np.minimum(rows[row], columns[column])
    b = np.maximum(rows[row], columns[column])
    return pa.table(
        {"ticker_a": tile["ticker"].take(a), "ticker_b": tile["ticker"].take(b)}
    )


def _estimate_correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Estimate correlations over shared segments, down-weighting those with unequal coverage."""
    covariance, x_variance, y_variance = np.zeros((3, len(x), len(y)), np.float32)
    for x_seg, y_seg in zip(x.T, y.T):
        signs = [
            np.unpackbits(s["sides"], axis=1).astype(np.float32) * 2 - 1
            for s in (x_seg, y_seg)
        ]
        cosine = np.sin(signs[0] @ signs[1].T * (np.pi / 2 / _SKETCH_BITS))
        days = x_seg["days"][:, None].astype(np.float32), y_seg["days"]
        coverage_ratio = np.minimum(*days) / np.maximum(*days).clip(1)
        weight = coverage_ratio**6
        covariance += (
            coverage_ratio**5.5 * cosine * np.outer(x_seg["norm"], y_seg["norm"])
        )
        x_variance += weight * x_seg["norm"][:, None] ** 2
        y_variance += weight * y_seg["norm"] ** 2
    with np.errstate(all="ignore"):
        return covariance / np.sqrt(x_variance) / np.sqrt(y_variance)
