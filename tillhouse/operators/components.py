"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and the number of
edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.operators.skew import skew_aware_join
from tillhouse.runtime.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` from a two-column edge list.

    Each component is identified by its smallest node, which has no row of its own in the result.
    """
    edges = materialize(
        input_edges.toDF("one", "other")
        .where("one != other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), keys_like=edges))
    return edges.selectExpr("high AS node", "low AS component")


def _get_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = skew_aware_join(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = skew_aware_join(
        edges, _get_min_neighbours(edges, "high"), ["high"], keys_like=keys_like
    )
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1 AS tangled")
    )
    return nodes.where("tangled").isEmpty()
