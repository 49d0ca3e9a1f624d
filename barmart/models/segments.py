"""Cluster securities into segments by beta, volatility and traded value using k-means.

A single random initialisation often converges to a poor local optimum, and Spark ML's k-means does
not accept initial centroids. Securities are therefore aggregated into a coarse grid, k-means is run
many times on the grid cells, and Spark then refines the best centroids on the full dataset.
"""

import logging
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    expr,
    floor,
    lit,
    ln,
    stddev_pop,
    struct,
    transform,
)

from barmart.functions.prices import ANNUALIZATION_FACTOR, clamp, is_extreme_return
from barmart.functions.windows import ticker_window
from barmart.operators.factor import MIN_RETURNS, fit_market_model, with_market_return
from barmart.operators.metrics import with_returns
from barmart.sources.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("beta", "ann_vol", "log_turnover")

# Number of cells on each side of a feature's mean. Cells widen outwards and the last is unbounded,
# so the grid has at most (2 * 12) ** 3 cells regardless of the number of securities.
_GRID_MAX_STDDEVS = 12
_CELLS_PER_STDDEV = 3

_NUM_INITS = 40
_MAX_ITERATIONS = 30
# Refinement stops once an iteration lowers the sum of squared distances by less than this fraction.
_MIN_IMPROVEMENT = 0.002


def segment_features(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute `FEATURES` per ticker, dropping tickers with too few returns or undefined values."""
    turnover = expr("avg(IF(volume > 0, close * volume, NULL))").over(ticker_window())
    returns = materialize(
        with_returns(bars)
        .select(
            "ticker", "trade_date", "daily_return", ln(turnover).alias("log_turnover")
        )
        .filter(~is_extreme_return("daily_return"))
    )
    return (
        fit_market_model(with_market_return(returns), ["ticker", "log_turnover"])
        .filter((col("return_count") >= min_returns) & (col("log_turnover") < np.inf))
        .withColumn(
            "ann_vol",
            ANNUALIZATION_FACTOR * expr("sqrt(return_spread / (return_count - 1))"),
        )
        .select("ticker", *FEATURES)
        .filter("beta IS NOT NULL")
    )


def assign_segments(
    features: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster on standardised features and add `segment`, numbered from 0 by ascending beta."""
    points = _with_scaled_features(materialize(features))
    cells, weights = _aggregate_grid_cells(points)
    if not len(cells):
        return points.withColumn("segment", lit(0)).drop("point")
    rngs = np.random.default_rng(seed).spawn(_NUM_INITS)
    _, centroids = min(
        (_run_kmeans(cells, weights, num_segments, rng) for rng in rngs),
        key=itemgetter(0),
    )
    centroids = _refine_centroids(points, centroids)
    sorted_centroids = centroids[np.argsort(centroids[:, 0], kind="stable")]
    return points.withColumn(
        "segment", _nearest_centroid(sorted_centroids)["segment"]
    ).drop("point")


def _with_scaled_features(features: DataFrame) -> DataFrame:
    moments = features.agg(*(array(avg(n), stddev_pop(n)) for n in FEATURES)).first()
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]
    return features.withColumn("point", array(*scaled))


def _aggregate_grid_cells(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and security count of each non-empty cell, in deterministic order."""

    def bin_index(coordinate: Column) -> Column:
        raw_index = floor(_CELLS_PER_STDDEV * asinh(coordinate))
        return clamp(raw_index, -_GRID_MAX_STDDEVS, _GRID_MAX_STDDEVS - 1)

    by_cell = points.groupBy(transform("point", bin_index).alias("cell"))
    cells = sorted(by_cell.agg(_centroid_expr(), F.count("*")).collect())
    return np.array([mean for _, mean, _ in cells]), np.array(
        [count for _, _, count in cells]
    )


def _run_kmeans(
    cells: np.ndarray, weights: np.ndarray, num_segments: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ and Lloyd's algorithm on the cells; return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = cells[:0], weights
    while len(centroids) < num_segments and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        member_weights = (
            squared_distances(centroids).argmin(axis=1)
            == np.arange(len(centroids))[:, None]
        ) * weights
        cluster_sizes = member_weights.sum(axis=1, keepdims=True)
        centroids = np.divide(
            member_weights @ cells,
            cluster_sizes,
            out=centroids,
            where=cluster_sizes > 0,
        )
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all points, with one aggregation by segment per iteration."""
    centroids = centroids.copy()
    previous_cost = np.inf
    for _ in range(_MAX_ITERATIONS):
        by_segment = points.withColumn("nearest", _nearest_centroid(centroids)).groupBy(
            "nearest.segment"
        )
        segments = by_segment.agg(_centroid_expr(), F.sum("nearest.distance")).collect()
        for segment, centroid, _ in segments:
            centroids[segment] = centroid
        cost = sum(distance for *_, distance in segments)
        if cost >= (1 - _MIN_IMPROVEMENT) * previous_cost:
            break
        previous_cost = cost
    else:
        log.warning("the segments have not settled after %d steps", _MAX_ITERATIONS)
    return centroids


def _centroid_expr() -> Column:
    return array(*(avg(col("point")[axis]) for axis in range(len(FEATURES))))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and `segment` index."""
    candidates = []
    for segment, centroid in enumerate(centroids.tolist()):
        distance = sum(
            (col("point")[axis] - coordinate) ** 2
            for axis, coordinate in enumerate(centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(segment).alias("segment"))
        )
    return array_min(array(*candidates))
