"""Extract statistical factors by principal component analysis (PCA) of all securities' returns.

If Z is the ticker-by-day matrix of standardized returns, Z Z' and Z' Z have the same leading
eigenvalues. Only Z' Z is bounded in size by the number of days, so factors are computed as time
series, and each ticker's loading is then derived from its row of Z.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barmart.operators.factor import MIN_RETURNS
from barmart.operators.packing import (
    build_calendar,
    iter_batches,
    map_series,
    align_to_calendar,
    pack_series,
)
from barmart.sources.scratch import materialize

# Number of elements in the trial basis broadcast to tasks (8 MB of doubles).
BASIS_CELLS = 1 << 20

_OVERSAMPLING_DIMS = 8
_MAX_PASSES = 200


class Factors(NamedTuple):
    """Unit-norm factor series over `calendar`, one per column, in descending eigenvalue order."""

    calendar: np.ndarray
    series: np.ndarray
    strengths: np.ndarray


def dominant_factor(
    returns: DataFrame, min_returns: int = MIN_RETURNS, basis_cells: int = BASIS_CELLS
) -> DataFrame:
    """Return the first principal component's `loading` per ticker and its `explained_share`."""
    schema = "ticker string, loading double"
    packed = pack_series(returns, min_rows=min_returns)
    packed = materialize(
        packed.where("array_min(daily_return) < array_max(daily_return)")
    )
    factors = leading_factors(packed, 1, tolerance=1e-11, basis_cells=basis_cells)
    eigenvalue = float(factors.strengths.sum())

    def compute_loadings(batch: pd.DataFrame) -> pd.DataFrame:
        values = np.nan_to_num(standardize_returns(batch, factors.calendar))
        return batch[["ticker"]].assign(
            loading=values @ factors.series[:, 0] / np.sqrt(eigenvalue)
        )

    loadings = materialize(map_series(packed, compute_loadings, schema))
    sign = loadings.selectExpr("IF(sum(loading) < 0, -1, 1)").scalar()
    # The sum of squares of n standardized values is n - 1.
    total_sum_squares = packed.selectExpr("sum(size(day) - 1)").scalar()
    return loadings.withColumns(
        {
            "loading": col("loading") * sign,
            "explained_share": eigenvalue / total_sum_squares,
        }
    )


def standardize_returns(batch: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Return the rows of Z for a batch of packed returns, with NaN for missing days."""
    scaled = batch["daily_return"].map(lambda x: (x - x.mean()) / (x.std(ddof=1) or 1))
    return align_to_calendar(batch["day"], scaled, calendar)


def leading_factors(
    packed: DataFrame, n_factors: int, tolerance: float, basis_cells: int = BASIS_CELLS
) -> Factors:
    """Compute the top `n_factors` components of materialized, packed returns by subspace iteration.

    Each pass over the data refines a basis as wide as `basis_cells` allows. For up to about four
    years of daily data the basis spans the full space, so a single pass is exact.
    """
    calendar = build_calendar(packed)
    n_days = len(calendar)
    if not n_days:
        return Factors(calendar, np.empty((0, 0)), np.empty(0))
    width = max(basis_cells // n_days, n_factors + _OVERSAMPLING_DIMS)
    rng = np.random.default_rng(0)
    basis = (
        np.eye(n_days)
        if width >= n_days
        else np.linalg.qr(rng.normal(size=(n_days, width))).Q
    )
    for _ in range(_MAX_PASSES):
        product = _multiply_gram_matrix(packed, calendar, basis)
        eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
        eigenvalues = eigenvalues[::-1][:n_factors]
        rotation = rotation[:, ::-1][:, :n_factors]
        series = basis @ rotation
        if (
            np.linalg.norm(product @ rotation - series * eigenvalues)
            <= tolerance * eigenvalues[0]
        ):
            return Factors(calendar, series, eigenvalues)
        basis = np.linalg.qr(product).Q
    raise ArithmeticError(f"the factors did not settle within {_MAX_PASSES} passes")


def _multiply_gram_matrix(
    packed: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute Z' Z @ basis by summing per-partition partial products by day."""
    broadcast_basis = packed.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_product(
        frames: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        product = np.zeros(broadcast_basis.value.shape)
        for batch in iter_batches(frames):
            values = np.nan_to_num(standardize_returns(batch, calendar))
            product += values.T @ (values @ broadcast_basis.value)
        yield pd.DataFrame({"day": calendar, "product": list(product)})

    total = vector_to_array(Summarizer.sum(array_to_vector(col("product")))).alias(
        "product"
    )
    partial_products = packed.mapInPandas(
        compute_partial_product, "day int, product array<double>"
    )
    rows = partial_products.groupBy("day").agg(total).toArrow().sort_by("day")
    broadcast_basis.destroy()
    return np.stack(rows["product"].to_numpy())
