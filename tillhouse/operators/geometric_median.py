"""Per-group geometric median (minimum mean distance) with a guaranteed error bound.

Spark first aggregates each group to the cell centroids of a polar grid around an initial estimate,
so even a large group fits in one task, where Weiszfeld's algorithm solves it. Replacing points with
their centroid never increases the mean distance, so a lower bound for the aggregated group also
holds for the original. A pass over all points then checks the result against the tolerance. The
rare group that fails is retried with a finer grid centred on that result.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from tillhouse.operators.skew import skew_aware_join
from tillhouse.operators.stacking import union_all
from tillhouse.runtime.workspace import materialize

# Serialize the solver with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Grid cell size relative to its distance from the estimate, and the factor applied on each retry.
_CELL_SIZE = 0.07
_REFINEMENT_FACTOR = 0.7

# Over-relaxing the Weiszfeld step speeds up convergence, provided the factor stays below 2.
_OVER_RELAXATION_FACTOR = 1.8

# Below this, squared distances underflow and points are treated as coincident.
_EPSILON = 1e-150


def compute_geometric_medians(points: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Compute the geometric median of each ``key`` from rows of key, x and y.

    Returns ``key``, ``points``, ``centre_x``, ``centre_y`` and the centre's ``mean_distance``,
    which is within a relative ``tolerance`` of the optimum.
    """
    points = materialize(points.toDF("key", "x", "y"))
    # Clamp the mean so identical points return their exact coordinates despite rounding error.
    means = (
        expr(f"least(greatest(avg({a}), min({a})), max({a})) AS centre_{a}")
        for a in "xy"
    )
    # The estimates become grouping keys, so materialize them: a task retry could round differently.
    estimates = materialize(
        points.groupBy("key").agg(expr("count(*) AS points"), *means)
    )
    is_converged = col("mean_distance") <= (1 + tolerance) * col("lower_bound")
    converged_dfs, cell_size = [], _CELL_SIZE
    while True:
        grid_df = _aggregate_to_grid(points, estimates, cell_size)
        results = materialize(
            _evaluate_centres(points, _solve_medians(grid_df, tolerance / 3))
        )
        converged_dfs.append(results.where(is_converged).drop("lower_bound"))
        estimates = results.where(~is_converged).select(*estimates.columns)
        if estimates.isEmpty():
            return union_all(converged_dfs)
        cell_size *= _REFINEMENT_FACTOR


def weiszfeld(
    sizes: np.ndarray, positions: np.ndarray, weights: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Weiszfeld's algorithm on contiguous groups of complex ``positions``.

    ``weights`` must sum to 1 per group. Returns each group's centre and a lower bound on its
    minimum mean distance. The bound comes from the dual problem: any vectors with norm at most 1
    that sum to zero are feasible, and the directions from the centre to the points nearly are.
    """
    centres = np.zeros(len(sizes), complex)
    bounds = np.zeros(len(sizes))
    active = np.arange(len(sizes))
    while len(active):
        starts = np.cumsum(sizes) - sizes
        offsets = positions - np.repeat(centres[active], sizes)
        distances = np.abs(offsets)
        cost = np.add.reduceat(weights * distances, starts)
        # Smoothing keeps the inverse-distance weight finite when the centre coincides with a point.
        smoothing = np.where(cost > _EPSILON, cost * tolerance / 2, 1)
        coeffs = weights / np.hypot(distances, np.repeat(smoothing, sizes))
        residual = np.add.reduceat(coeffs * offsets, starts)
        correction = (residual.conj() * np.add.reduceat(weights * offsets, starts)).real
        bound = (np.add.reduceat(coeffs * distances**2, starts) - correction) / (
            1 + np.abs(residual)
        )
        bounds[active] = np.where(cost > _EPSILON, bound, cost)

        unconverged = cost > bounds[active] * (1 + tolerance)
        steps = _OVER_RELAXATION_FACTOR * residual / np.add.reduceat(coeffs, starts)
        centres[active] += np.where(unconverged, steps, 0)
        point_mask = np.repeat(unconverged, sizes)
        active = active[unconverged]
        sizes = sizes[unconverged]
        positions = positions[point_mask]
        weights = weights[point_mask]
    return centres, bounds


def _aggregate_to_grid(
    points: DataFrame, estimates: DataFrame, cell_size: float
) -> DataFrame:
    """Return one row per group, with the weighted centroid of each non-empty cell in ``masses``."""
    ring = f"floor(ln(nullif(hypot(dx, dy), 0)) / {cell_size}D)"
    sector = f"floor(atan2(dy, dx) / {cell_size}D)"
    return (
        skew_aware_join(points, estimates, ["key"])
        .selectExpr(*estimates.columns, "x - centre_x AS dx", "y - centre_y AS dy")
        .groupBy(*estimates.columns, expr(ring), expr(sector))
        .agg(
            expr(
                "struct(avg(dx) AS dx, avg(dy) AS dy, count(*) / points AS weight) AS mass"
            )
        )
        .groupBy(*estimates.columns)
        .agg(expr("sort_array(collect_list(mass)) AS masses"))
    )


def _solve_medians(grid_df: DataFrame, tolerance: float) -> DataFrame:
    @arrow_udf("dx double, dy double, lower_bound double")
    def solve_batch(centroids: pa.Array) -> pa.Array:
        sizes = centroids.value_lengths().to_numpy()
        dx, dy, weights = (
            values.to_numpy() for values in centroids.flatten().flatten()
        )
        centres, bounds = weiszfeld(sizes, dx + 1j * dy, weights, tolerance)
        return pa.StructArray.from_arrays(
            [centres.real, centres.imag, bounds], ["dx", "dy", "lower_bound"]
        )

    return grid_df.withColumn("solution", solve_batch("masses")).selectExpr(
        "key",
        "points",
        "centre_x + solution.dx AS centre_x",
        "centre_y + solution.dy AS centre_y",
        "solution.lower_bound",
    )


def _evaluate_centres(points: DataFrame, centres: DataFrame) -> DataFrame:
    distance = expr("avg(hypot(x - centre_x, y - centre_y)) AS mean_distance")
    evaluated = (
        skew_aware_join(points, centres, ["key"])
        .groupBy(*centres.columns)
        .agg(distance)
    )
    # Relax the bound to allow for the limited precision of a centre stored as doubles.
    rounding_error = expr("1e-15 * hypot(centre_x, centre_y)")
    return evaluated.withColumn("lower_bound", col("lower_bound") + rounding_error)
