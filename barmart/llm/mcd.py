"""Minimum covariance determinant estimates (Rousseeuw and Van Driessen, 1999) for many groups.

A concentration step keeps the rows closest to a group's estimate and re-estimates from them.
Here it is a single aggregation: moments are summed in narrow distance bins, which are accumulated
up to the support fraction. No single task has to process a large group, and the linear algebra
runs as column expressions on one row per group.

Vectors must be scaled so that one unit is the smallest meaningful difference. Each variance is
regularized by adding 1, so distances stay finite when a feature is constant in a group's support.
"""

import logging
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    to_json,
)

from barmart.functions.windows import cumulative_window
from barmart.sources.scratch import materialize_and_count, materialize_as_parquet

log = logging.getLogger(__name__)

_BINS_PER_LOG_UNIT = 32
_ESTIMATES_PER_TASK = 1000
_BROADCAST_ESTIMATES = 50_000


class McdSettings(NamedTuple):
    """Estimates are fitted on the most tightly clustered `support` fraction of a group's rows.

    A group is padded to `full_rows` with pseudo-observations that follow its parent group's
    estimate, so smaller groups shrink more toward their parent. Iteration stops when no
    log-determinant changes by more than `tolerance`, or with a warning after `max_steps`.
    """

    support: float = 0.6
    full_rows: int = 60
    tolerance: float = 0.05
    max_steps: int = 50


def with_robust_distance(
    rows: DataFrame,
    group_cols: Sequence[str],
    n_dimensions: int,
    settings: McdSettings = McdSettings(),
) -> DataFrame:
    """Add the Mahalanobis `distance` of each row's `vector` from its group's estimate.

    `group_cols` defines the group hierarchy, coarsest first; null is a valid group value. Rows with
    a null vector are excluded from the fit and get a null distance. Rows are deduplicated for the
    fit, so duplicates cannot dominate a group's estimate. `rows` is read twice.
    """
    moments = _Moments(n_dimensions, settings.support)
    points = materialize_as_parquet(
        rows.select(*group_cols, "vector").dropna(subset="vector").distinct()
    )
    estimates = None
    for depth in range(len(group_cols) + 1):
        keys = {
            "group": _key(group_cols[:depth]),
            "parent": _key(group_cols[: max(depth - 1, 0)]),
        }
        keyed_points = points.withColumns(keys).select(*keys, "vector")
        estimates = _fit(keyed_points, estimates, moments, settings)
    joined = rows.withColumn("group", _key(group_cols)).join(estimates, "group", "left")
    return moments.with_distance(joined).select(*rows.columns, "distance")


def _key(columns: Sequence[str]) -> Column:
    return to_json(array(lit("all"), *(col(name).cast("string") for name in columns)))


class _Moments:
    """Column expressions for an estimate: raw moments `m_i`, `m_i_j`, Cholesky factor `l_i_j`."""

    def __init__(self, n_dimensions: int, support: float):
        self.axes = range(n_dimensions)
        products = [
            *((i,) for i in self.axes),
            *combinations_with_replacement(self.axes, 2),
        ]
        self.products = {"_".join(["m", *map(str, axes)]): axes for axes in products}
        self._inflation = _consistency_factor(n_dimensions, support)

    def sums(self) -> list[Column]:
        return [
            expr(f"sum({' * '.join(f'vector[{i}]' for i in axes)}) AS {name}")
            for name, axes in self.products.items()
        ]

    def with_factor(self, estimates: DataFrame) -> DataFrame:
        """Add the Cholesky factor and log-determinant of the covariance matrix."""

        def residual_sql(i: int, j: int) -> str:
            subtracted_terms = "".join(f" - l_{i}_{k} * l_{j}_{k}" for k in range(j))
            return (
                f"({self._inflation}D * (m_{j}_{i} - m_{i} * m_{j}){subtracted_terms})"
            )

        for j in self.axes:
            pivot = f"sqrt(1 + {residual_sql(j, j)})"
            below_diagonal = (
                f"{residual_sql(i, j)} / {pivot} AS l_{i}_{j}"
                for i in self.axes[j + 1 :]
            )
            estimates = estimates.selectExpr(
                "*", f"{pivot} AS l_{j}_{j}", *below_diagonal
            )
        log_det = " + ".join(f"2 * ln(l_{i}_{i})" for i in self.axes)
        return estimates.withColumn("log_det", expr(log_det))

    def with_distance(self, rows: DataFrame) -> DataFrame:
        """Add the `distance` of `vector` from the row's estimate, using forward substitution."""
        for i in self.axes:
            subtracted_terms = "".join(f" - l_{i}_{k} * z_{k}" for k in range(i))
            rows = rows.selectExpr(
                "*", f"(vector[{i}] - m_{i}{subtracted_terms}) / l_{i}_{i} AS z_{i}"
            )
        sum_of_squares = " + ".join(f"z_{i} * z_{i}" for i in self.axes)
        return rows.withColumn("distance", expr(f"sqrt({sum_of_squares})"))


def _consistency_factor(n_dimensions: int, support: float) -> float:
    """Return the covariance correction for a normal distribution truncated to `support`.

    Uses the Wilson-Hilferty approximation to the chi-square distribution.
    """

    def chi2_cube_root_dist(dof: int) -> NormalDist:
        return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5) * dof ** (1 / 3)

    quantile = chi2_cube_root_dist(n_dimensions).inv_cdf(support)
    return support / chi2_cube_root_dist(n_dimensions + 2).cdf(quantile)


def _fit(
    rows: DataFrame,
    parent_estimates: DataFrame | None,
    moments: _Moments,
    settings: McdSettings,
) -> DataFrame:
    """Fit each group from two initial estimates and keep the fit with the smaller determinant."""
    estimates, n_estimates = materialize_and_count(
        moments.with_factor(_initial_estimates(rows, parent_estimates, moments))
    )
    min_rows = 0 if parent_estimates is None else settings.full_rows
    n_partitions = n_estimates // _ESTIMATES_PER_TASK + 1

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast(df) if n_estimates <= _BROADCAST_ESTIMATES else df

    for _ in range(settings.max_steps):
        updated = _concentration_step(
            rows, maybe_broadcast(estimates), moments, settings.support, min_rows
        )
        is_unconverged = F.abs(col("log_det") - col("previous")) > settings.tolerance
        estimates, n_unconverged = materialize_and_count(
            updated.coalesce(n_partitions), is_unconverged
        )
        if not n_unconverged:
            break
    else:
        log.warning(
            "robust estimates have not settled after %d steps", settings.max_steps
        )
    rank = row_number().over(Window.partitionBy("group").orderBy("log_det", "start"))
    best = estimates.withColumn("rank", rank).filter("rank = 1")
    return maybe_broadcast(
        materialize_as_parquet(best.drop("rank", "prior").coalesce(n_partitions))
    )


def _initial_estimates(
    rows: DataFrame, parent_estimates: DataFrame | None, moments: _Moments
) -> DataFrame:
    """Return two initial estimates per group: its medians with unit covariance, and its `prior`.

    The prior is the parent's estimate if there is one, or else the empirical mean and covariance.
    """
    # Rounding limits the number of distinct values that the exact median has to count.
    medians = (
        expr(f"median(rint(vector[{i}] * 8)) / 8 AS mid_{i}") for i in moments.axes
    )
    groups = rows.groupBy("group", "parent").agg(
        count("*").alias("n"), *medians, *moments.sums()
    )
    if parent_estimates is None:
        means = (col(name) / col("n") for name in moments.products)
        groups = groups.withColumn("prior", array(*means))
    else:
        priors = parent_estimates.select(
            col("group").alias("parent"), array(*moments.products)
        )
        groups = groups.join(priors.toDF("parent", "prior"), "parent")
    initial_moments = (
        f"IF(start = 0, {' * '.join(f'mid_{i}' for i in axes)}, prior[{index}]) AS {name}"
        for index, (name, axes) in enumerate(moments.products.items())
    )
    group_starts = groups.withColumn("start", explode(lit([0, 1])))
    return group_starts.selectExpr("group", "start", "prior", *initial_moments)


def _concentration_step(
    rows: DataFrame,
    estimates: DataFrame,
    moments: _Moments,
    support: float,
    min_rows: int,
) -> DataFrame:
    """Run one concentration step (C-step).

    The support always includes the pseudo-observations, and its last bin gets a fractional weight.
    """
    keys = ["group", "start"]
    distance_bin = floor(log1p("distance") * _BINS_PER_LOG_UNIT).alias("bin")
    bins = (
        moments.with_distance(rows.join(estimates, "group"))
        .groupBy(*keys, distance_bin)
        .agg(count("*").alias("n"), *moments.sums())
    )
    window = Window.partitionBy(*keys)
    pseudo_count = greatest(min_rows - F.sum("n").over(window), lit(0))
    target_count = (F.sum("n").over(window) + pseudo_count) * support - pseudo_count
    preceding_count = F.sum("n").over(cumulative_window(window.orderBy("bin"))) - col(
        "n"
    )
    bin_weight = greatest(
        lit(0), least(lit(1), (target_count - preceding_count) / col("n"))
    )
    support_sums = (
        bins.withColumns({"share": bin_weight, "imagined": pseudo_count})
        .groupBy(*keys, "imagined")
        .agg(
            *(
                expr(f"sum(share * {name}) AS {name}")
                for name in ["n", *moments.products]
            )
        )
    )
    shrunk_moments = (
        f"({name} + imagined * prior[{index}]) / (n + imagined) AS {name}"
        for index, name in enumerate(moments.products)
    )
    previous = estimates.selectExpr(*keys, "prior", "log_det AS previous")
    return moments.with_factor(
        support_sums.join(previous, keys).selectExpr(*previous.columns, *shrunk_moments)
    )
