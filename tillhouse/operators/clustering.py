"""Weighted k-means for 2D points.

MLlib's k-means ignores weights during initialization and does not accept custom initial centres, so
it often converges to a poor local optimum. This implementation initializes from the best of many
trials on a coarse, fixed-size histogram, then runs Lloyd's algorithm on all points.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor

Centre = tuple[float, float]

HISTOGRAM_BINS_PER_AXIS = 48
_NUM_TRIALS = 24
_ITERATIONS_PER_TRIAL = 20

# Clamp away floating-point error so that the mean of identical points is exactly their position.
_WEIGHTED_MEAN_EXPRS = [
    f"least(greatest(sum({axis} * weight) / sum(weight), min({axis})), max({axis})) AS mean_{axis}"
    for axis in "xy"
]


def nearest_centre(x: str, y: str, centres: Sequence[Centre]) -> Column:
    """Return a struct of the nearest centre's ``squared`` distance, 1-based ``number``, ``x``, ``y``."""
    candidates = ", ".join(
        f"struct(pow({x} - ({cx}D), 2) + pow({y} - ({cy}D), 2), {cluster_id}, {cx}D, {cy}D)"
        for cluster_id, (cx, cy) in enumerate(centres, start=1)
    )
    array_type = "array<struct<squared: double, number: int, x: double, y: double>>"
    return expr(f"array_min(CAST(array({candidates}) AS {array_type}))")


def weighted_kmeans(
    points: DataFrame, k: int, tolerance: float, seed: int = 0
) -> list[Centre]:
    """Return ``k`` sorted centres for (x, y, weight) rows, or one per distinct point if fewer.

    Every cluster is non-empty, and its centre is within ``tolerance`` of its weighted mean.
    """
    points = points.toDF("x", "y", "weight")
    centres = _initialize_centres(points, k, seed)
    while centres:
        clusters = (
            points.withColumn("nearest", nearest_centre("x", "y", centres))
            .groupBy("nearest.number")
            .agg(
                *map(expr, _WEIGHTED_MEAN_EXPRS),
                expr("max(struct(nearest.squared, x, y)) AS outermost"),
                expr("min(x) < max(x) OR min(y) < max(y) AS divisible"),
            )
            .collect()
        )
        means = {
            cluster.number: (cluster.mean_x, cluster.mean_y) for cluster in clusters
        }
        farthest_points = sorted(
            (c.outermost for c in clusters if c.divisible), reverse=True
        )
        new_centres = [
            (point.x, point.y) for point in farthest_points[: k - len(clusters)]
        ]
        max_shift = max(
            math.dist(mean, centres[cluster_id - 1])
            for cluster_id, mean in means.items()
        )
        if not new_centres and len(means) == len(centres) and max_shift <= tolerance:
            break
        centres = sorted({*means.values(), *new_centres})
    return centres


def _initialize_centres(points: DataFrame, k: int, seed: int) -> list[Centre]:
    (extent,) = points.selectExpr("greatest(max(x) - min(x), max(y) - min(y))").first()
    if extent is None:
        return []
    bin_width = (extent or 1) / HISTOGRAM_BINS_PER_AXIS
    histogram = (
        points.groupBy(floor(col("x") / bin_width), floor(col("y") / bin_width))
        .agg(*map(expr, _WEIGHTED_MEAN_EXPRS), expr("double(sum(weight)) AS mass"))
        .select("mean_x", "mean_y", "mass")
    )
    x, y, weights = np.array(sorted(histogram.collect())).T
    rng = np.random.default_rng(seed)
    trials = (
        _run_kmeans_trial(x + 1j * y, weights, min(k, len(weights)), rng)
        for _ in range(_NUM_TRIALS)
    )
    _, best_centres = min(trials, key=lambda trial: trial[0])
    return sorted({(float(centre.real), float(centre.imag)) for centre in best_centres})


def _run_kmeans_trial(
    bins: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ on histogram bins encoded as complex numbers; return the cost and centres."""
    centres = np.array([rng.choice(bins, p=weights / weights.sum())])
    while len(centres) < k:
        sampling_weights = weights * np.abs(bins[:, None] - centres).min(axis=1) ** 2
        centres = np.append(
            centres, rng.choice(bins, p=sampling_weights / sampling_weights.sum())
        )
    for _ in range(_ITERATIONS_PER_TRIAL):
        assignments = np.abs(bins[:, None] - centres).argmin(axis=1)
        cluster_weights = (assignments == np.unique(assignments)[:, None]) * weights
        centres = (cluster_weights * bins).sum(axis=1) / cluster_weights.sum(axis=1)
    return (
        float((weights * np.abs(bins[:, None] - centres).min(axis=1) ** 2).sum()),
        centres,
    )
