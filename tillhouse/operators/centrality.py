"""PageRank and neighbour counts for the item co-occurrence graph.

Small baskets are expanded into direct edges. A large basket would produce a quadratic number of
edges, so it is represented by a single hub node that propagates scores between its items, and by a
membership bitmap for counting neighbours. Both representations give the same result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, struct

from tillhouse.operators.joins import enrich
from tillhouse.operators.ordering import add_running_totals
from tillhouse.operators.skew import (
    skew_aware_join,
    find_hot_keys,
    salted_join,
    repartition_across_cores,
)
from tillhouse.operators.stacking import union_all
from tillhouse.runtime.sizes import is_broadcastable
from tillhouse.runtime.workspace import materialize

SMALL_BASKET_THRESHOLD = 64
HOPS_PER_CHECKPOINT = 10


def compute_item_centrality(
    memberships: DataFrame,
    iterations: int,
    damping: float,
    size_threshold: int = SMALL_BASKET_THRESHOLD,
) -> DataFrame:
    """Return each ``item`` in ``memberships`` with its ``neighbour_count`` and PageRank ``score``.

    The edge between two items is weighted by the number of baskets they share.
    """
    items = materialize(
        memberships.groupBy("item")
        .agg(
            expr("sum(basket_size - 1) AS total_weight"),
            expr("max(basket_size) AS largest"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    item_count, max_basket_size = items.selectExpr(
        "count(*)", "coalesce(max(largest), 0)"
    ).first()
    basket_nodes = materialize(
        enrich(memberships, items, "item", ["node", "total_weight"]).drop("item")
    )
    direct_edges = materialize(
        _build_direct_edges(basket_nodes.where(f"basket_size <= {size_threshold}"))
    )
    if max_basket_size > size_threshold:
        large_baskets = _with_hub_nodes(
            basket_nodes.where(f"basket_size > {size_threshold}")
        )
        neighbours, hops = _count_neighbours_by_bitmap(
            large_baskets, direct_edges
        ), _build_hub_edges(large_baskets, direct_edges)
    else:
        neighbours, hops = direct_edges.selectExpr(
            "source AS node", "1L AS neighbours"
        ), [direct_edges]

    uniform_score = 1 / max(item_count, 1)
    steps = [_make_propagation_step(edges) for edges in hops]
    scores = items.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        for step in steps:
            scores = step(scores)
        scores = scores.withColumn(
            "score", (1 - damping) * uniform_score + damping * col("score")
        )
        if iteration * len(steps) % HOPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)

    neighbour_counts = neighbours.groupBy("node").agg(
        expr("sum(neighbours) AS neighbour_count")
    )
    scored = items.join(neighbour_counts, "node").join(scores, "node")
    return scored.select("item", "neighbour_count", "score")


def _build_direct_edges(small_baskets: DataFrame) -> DataFrame:
    """Build small-basket edges with the score ``share`` passed from ``source`` to ``target``."""
    targets = small_baskets.selectExpr("basket", "node AS target")
    return (
        small_baskets.join(targets, "basket")
        .where("node != target")
        .groupBy(expr("node AS source"), "target")
        .agg(expr("count(*) / max(total_weight) AS share"))
    )


def _with_hub_nodes(large_baskets: DataFrame) -> DataFrame:
    """Replace ``basket`` with ``hub``, a negative node ID that cannot collide with an item's."""
    hub_ids = materialize(
        large_baskets.select("basket")
        .distinct()
        .withColumn("hub", -1 - monotonically_increasing_id())
    )
    return materialize(enrich(large_baskets, hub_ids, "basket").drop("basket"))


def _build_hub_edges(
    large_baskets: DataFrame, direct_edges: DataFrame
) -> list[DataFrame]:
    """Build two edge sets that, applied in sequence, are equivalent to the edges of all baskets.

    Items send their scores to the hub, which sends the sum back to every item in the basket. Each
    item's contribution to itself is subtracted in the first hop.
    """
    to_hub = large_baskets.selectExpr(
        "node AS source", "hub AS target", "1 / total_weight AS share"
    )
    corrections = large_baskets.selectExpr(
        "node AS source", "node AS target", "-1 / total_weight AS share"
    )
    from_hub = large_baskets.selectExpr(
        "hub AS source", "node AS target", "1D AS share"
    )
    targets = (
        direct_edges.select("target").union(large_baskets.select("node")).distinct()
    )
    self_loops = targets.selectExpr("target AS source", "target", "1D AS share")
    return [
        union_all([direct_edges, to_hub, corrections]),
        materialize(from_hub.unionByName(self_loops)),
    ]


def _make_propagation_step(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    hot_sources = [] if is_broadcastable(edges) else find_hot_keys(edges, ["source"])

    def propagate(scores: DataFrame) -> DataFrame:
        contributions = salted_join(
            edges, scores.toDF("source", "score"), ["source"], "inner", hot_sources
        )
        return contributions.groupBy(expr("target AS node")).agg(
            expr("sum(score * share) AS score")
        )

    return propagate


def _count_neighbours_by_bitmap(
    large_baskets: DataFrame, direct_edges: DataFrame
) -> DataFrame:
    """Return (``node``, ``neighbours``) rows that sum to each item's distinct neighbour count.

    Items in large baskets get consecutive bitmap indices (``seat``). A neighbour set (``circle``)
    is either a large basket or a single indexed item reached through a small basket. An item's
    indexed neighbours are the union of its sets' bitmaps. Items with identical neighbour sets share
    a fingerprint (``kin``), and the union is computed only once per fingerprint.
    """
    nodes = large_baskets.select("node").distinct()
    node_indices = materialize(add_running_totals(nodes, ["node"], {"seat": lit(1)}))
    indexed_edges = direct_edges
    for end_col in ("source", "target"):
        indexed_edges = skew_aware_join(
            indexed_edges,
            node_indices.toDF(end_col, f"{end_col}_seat"),
            [end_col],
            keys_like=direct_edges,
        )
    indexed_edges = materialize(
        indexed_edges.selectExpr("source AS node", "target AS circle")
    )
    neighbour_sets = large_baskets.selectExpr("node", "hub AS circle").unionByName(
        indexed_edges
    )

    # A node may have too many neighbour sets to collect, so group by a 128-bit fingerprint of them.
    hashes = (expr(f"bit_xor(xxhash64({seed}, circle))") for seed in (1, 2))
    fingerprints = materialize(
        neighbour_sets.groupBy("node").agg(struct(*hashes).alias("kin"))
    )
    representatives = fingerprints.groupBy("kin").agg(expr("min(node) AS node"))
    fingerprint_sets = materialize(
        skew_aware_join(neighbour_sets, representatives, ["node"]).drop("node")
    )

    singletons = indexed_edges.selectExpr("circle AS node", "circle").distinct()
    bitmaps = materialize(
        enrich(
            large_baskets.selectExpr("node", "hub AS circle").unionByName(singletons),
            node_indices,
            "node",
        )
        .groupBy("circle", expr("bitmap_bucket_number(seat) AS bucket"))
        .agg(expr("bitmap_construct_agg(bitmap_bit_position(seat)) AS bitmap"))
    )
    neighbour_counts = materialize(
        skew_aware_join(
            repartition_across_cores(fingerprint_sets, "kin"),
            bitmaps,
            ["circle"],
            keys_like=fingerprint_sets,
        )
        .groupBy("kin", "bucket")
        .agg(expr("bitmap_count(bitmap_or_agg(bitmap)) AS seats"))
        .groupBy("kin")
        # Exclude the item itself, which appears in the bitmap of each of its large baskets.
        .agg(expr("sum(seats) - 1 AS neighbours"))
    )
    return union_all(
        [
            enrich(fingerprints, neighbour_counts, "kin").drop("kin"),
            direct_edges.selectExpr("source AS node", "1L AS neighbours"),
            indexed_edges.selectExpr("node", "-1L AS neighbours"),
        ]
    )
