"""Nearest-neighbour and radius search without a cross join of points and sites.

Sites are aggregated into a hierarchy of grids, which each point traverses from coarse to fine. A
cell entirely inside the radius is counted immediately. A cell that is outside and cannot contain
the nearest site is pruned. Exact distances are computed only for the remaining leaf cells.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from tillhouse.functions.geo import EARTH_RADIUS_KM, great_circle_km, unit_vector
from tillhouse.operators.skew import repartition_across_cores
from tillhouse.runtime.workspace import materialize

# Each level splits a cell into a 4x4 grid. Cells are 2,500 km wide at level 2 and 2 m at level 12.
_QUADTREE_LEVELS = range(2, 13)

LOCATIONS_PER_LEAF = 32

# Broadcast coarse grids, because shuffling on their cells would skew most points into a few tasks.
MAX_BROADCAST_CELLS = 50_000

# Well above the floating-point error of a unit-sphere chord, and well below any real distance.
_MARGIN = 1e-12


def find_nearby_sites(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    leaf_size: int = LOCATIONS_PER_LEAF,
) -> DataFrame:
    """Return each point's count of ``sites_within`` the radius, ``nearest_site`` and ``nearest_km``.

    Both inputs are rows of id, latitude and longitude; the point's id is returned as ``point``.
    Distance ties are broken by the smallest site id. The result is empty if there are no sites.
    """
    locations = materialize(
        sites.toDF("site", "site_lat", "site_lng")
        .groupBy("site_lat", "site_lng")
        .agg(expr("min(site) AS site"), expr("count(*) AS sites"))
    )
    cells = materialize(_summarize_cells(locations))
    level_stats = cells.groupBy("level").agg(count("*"), F.max("spots")).collect()
    large_levels = {
        level for level, num_cells, _ in level_stats if num_cells > MAX_BROADCAST_CELLS
    }
    coarse_levels = {
        level for level, _, max_locations in level_stats if max_locations > leaf_size
    }
    leaf_level = min(
        set(_QUADTREE_LEVELS) - coarse_levels, default=_QUADTREE_LEVELS[-1]
    )

    frontier = repartition_across_cores(
        points.toDF("point", "lat", "lng"), "point"
    ).withColumns(
        unit_vector("lat", "lng")
        | {
            "cell": _cell_id("0", "lat", "lng"),
            "counted": expr("0L"),
            "counting": lit(True),
        }
    )
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    for level in range(_QUADTREE_LEVELS[0], leaf_level + 1):
        grid = cells.where(f"level = {level}")
        frontier = _expand_frontier(
            frontier, grid if level in large_levels else broadcast(grid), chord
        )

    return (
        frontier.join(locations.withColumn("cell", _cell_id(str(leaf_level))), "cell")
        .withColumn("km", great_circle_km("lat", "lng", "site_lat", "site_lng"))
        .withColumn("in_reach", expr(f"if(counting AND km <= {radius_km}D, sites, 0)"))
        .groupBy("point")
        .agg(
            expr("max(counted) + sum(in_reach) AS sites_within"),
            expr("min(struct(km, site)).site AS nearest_site"),
            expr("min(km) AS nearest_km"),
        )
    )


def _cell_id(level: str, lat: str = "site_lat", lng: str = "site_lng") -> Column:
    row = f"floor(({lat} + 90) / 360 * pow(4, {level}))"
    column = (
        f"floor(pmod({lng}, 360) / 360 * pow(4, {level})) % bigint(pow(4, {level}))"
    )
    return expr(f"shiftleft({row}, 32) + {column}")


def _summarize_cells(locations: DataFrame) -> DataFrame:
    """Return every level's non-empty cells with their ``parent``, counts and bounding box."""
    parent = _cell_id(f"if(level = {_QUADTREE_LEVELS[0]}, 0, level - 1)")
    bounds = (
        f"{agg}({axis}) AS {agg}_{axis}" for axis in "xyz" for agg in ("min", "max")
    )
    return (
        locations.withColumns(unit_vector("site_lat", "site_lng"))
        .withColumn(
            "level",
            expr(f"explode(sequence({_QUADTREE_LEVELS[0]}, {_QUADTREE_LEVELS[-1]}))"),
        )
        .groupBy("level", parent.alias("parent"), _cell_id("level").alias("cell"))
        .agg(*map(expr, ["count(*) AS spots", "sum(sites) AS sites", *bounds]))
    )


def _expand_frontier(
    frontier: DataFrame, children: DataFrame, chord: float
) -> DataFrame:
    """Expand each point's cells into their children, pruning those that need no further search."""
    min_dist_sq = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in "xyz"
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in "xyz"
    )
    contained_site_count = expr(f"sum(if(counting AND far <= {chord}D, sites, 0))")
    point_window = Window.partitionBy("point")
    return (
        frontier.withColumnRenamed("cell", "parent")
        .join(children, "parent")
        .selectExpr(
            "*",
            f"sqrt({min_dist_sq}) - {_MARGIN} AS near",
            f"sqrt({max_dist_sq}) + {_MARGIN} AS far",
        )
        .withColumns(
            {
                "counted": col("counted") + contained_site_count.over(point_window),
                "counting": expr(f"counting AND near <= {chord}D AND far > {chord}D"),
                "sure_reach": F.min("far").over(point_window),
            }
        )
        .where("counting OR near <= sure_reach")
        .select(*frontier.columns)
    )
