"""Agglomerative community detection on a weighted graph, using only joins and aggregations.

In each iteration, every community merges with its most similar neighbour if their edge weight is
higher than expected from their degrees. The number of mergeable communities at least halves each
time, so few iterations are needed. See Bateni et al., "Affinity Clustering: Hierarchical Clustering
at Scale" (2017).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, max_by, sqrt, struct

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import enrich
from tillhouse.runtime.workspace import materialize


def detect_communities(input_edges: DataFrame, min_lift: float = 1.0) -> DataFrame:
    """Return each ``node`` and its ``community`` from (node, node, weight) rows.

    Two communities merge only if their edge weight exceeds ``min_lift`` times the weight expected
    by chance. At 1, that is exactly when merging increases modularity. Each community is
    identified by its smallest node.
    """
    symmetric_edges = input_edges.toDF("a", "b", "weight").selectExpr(
        "stack(2, a, b, b, a) AS (one, other)", "weight"
    )
    edges = _sum_edge_weights(symmetric_edges)
    assignments = edges.selectExpr("one AS node", "one AS community").distinct()
    total_weight = edges.agg(expr("double(sum(weight))")).first()[0]
    while not (
        merges := connected_components(
            _find_merge_targets(edges, total_weight, min_lift)
        )
    ).isEmpty():
        edges = _sum_edge_weights(
            _relabel_communities(
                _relabel_communities(edges, "one", merges), "other", merges
            )
        )
        assignments = _relabel_communities(assignments, "community", merges)
    return assignments


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("one", "other").agg(expr("sum(weight) AS weight")))


def _find_merge_targets(
    edges: DataFrame, total_weight: float | None, min_lift: float
) -> DataFrame:
    degrees = edges.groupBy("one").agg(expr("double(sum(weight)) AS degree"))
    with_degrees = enrich(
        enrich(edges, degrees, "one"), degrees.toDF("other", "other_degree"), "other"
    )
    degree_product = col("degree") * col("other_degree")
    return (
        with_degrees.where(
            (col("one") != col("other"))
            & (col("weight") * total_weight > min_lift * degree_product)
        )
        .groupBy("one")
        .agg(max_by("other", struct(col("weight") / sqrt(degree_product), "other")))
    )


def _relabel_communities(frame: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = enrich(frame, merges.toDF(column, "moved_to"), column)
    return joined.withColumn(column, coalesce("moved_to", column)).drop("moved_to")
