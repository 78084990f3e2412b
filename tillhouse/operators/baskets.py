"""Market basket analysis that avoids enumerating the item pairs of large baskets."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.joins import enrich
from tillhouse.operators.skew import skew_aware_join
from tillhouse.runtime.literals import literal_frame
from tillhouse.runtime.workspace import materialize


def build_basket_memberships(basket_items: DataFrame) -> DataFrame:
    """Return the distinct ``basket``, ``item`` and ``basket_size`` from (basket, item) rows.

    Single-item baskets have no co-occurrences and are dropped.
    """
    valid_items = basket_items.toDF("basket", "item").dropna()
    memberships = valid_items.distinct()
    sizes = memberships.groupBy("basket").agg(expr("count(*) AS basket_size"))
    return materialize(
        enrich(
            memberships,
            sizes.where("basket_size > 1"),
            "basket",
            how="inner",
            keys_like=valid_items,
        )
    )


def find_repeat_cooccurrence_edges(memberships: DataFrame) -> DataFrame:
    """Return enough edges to connect exactly those items that co-occur in two or more baskets.

    Two items in two baskets form a 4-cycle. Each cycle is found from its highest-degree node,
    visiting only lower-degree nodes (Chiba and Nishizeki, 1985). A very large basket or a
    best-selling item is therefore never expanded into pairs.
    """
    item_degrees = (
        memberships.groupBy("item")
        .agg(expr("count(*) AS item_size"))
        .where("item_size > 1")
    )
    with_degrees = materialize(enrich(memberships, item_degrees, "item", how="inner"))

    def find_two_hop_paths(
        end_col: str, middle_col: str, degree_condition: str
    ) -> DataFrame:
        first_hops = with_degrees.where(degree_condition).selectExpr(
            middle_col, f"{end_col} AS top", f"{end_col}_size AS top_size"
        )
        joined = skew_aware_join(with_degrees, first_hops, [middle_col])
        return joined.where(f"({end_col}_size, {end_col}) < (top_size, top)").select(
            "top", middle_col, end_col
        )

    edges_from_items = (
        find_two_hop_paths("item", "basket", "item_size > basket_size")
        .groupBy("top", "item")
        .agg(expr("count(*) AS shared"))
        .where("shared > 1")
        .select("top", "item")
    )
    # Items shared by two baskets form a clique, so a star around the smallest one connects them.
    shared_items = materialize(
        find_two_hop_paths("basket", "item", "basket_size >= item_size")
    )
    star_centres = (
        shared_items.groupBy("top", "basket")
        .agg(expr("min(item) AS first_item"), expr("count(*) AS shared"))
        .where("shared > 1")
    )
    edges_from_baskets = skew_aware_join(
        shared_items, star_centres, ["top", "basket"]
    ).select("first_item", "item")
    return edges_from_items.union(edges_from_baskets)


def find_frequent_itemsets(
    basket_labels: DataFrame, min_baskets: int, support_denominator: int
) -> DataFrame:
    """Find frequent itemsets of two or more labels from (basket, label) rows.

    An itemset needs at least ``min_baskets`` baskets and a support of ``1 / support_denominator``.
    Returns its sorted ``labels``, ``basket_count`` and ``support``. Labels must have low
    cardinality (e.g. categories), since each basket's distinct labels are collected into one row.
    """
    valid_labels = basket_labels.toDF("basket", "label").dropna()
    baskets = materialize(
        valid_labels.groupBy("basket")
        .agg(expr("collect_set(label) AS items"))
        .select("items")
    )
    total_count, multi_label_count = baskets.selectExpr(
        "count(*)", "count_if(size(items) > 1)"
    ).first()
    min_count = max(min_baskets, math.ceil(total_count / support_denominator), 1)
    if multi_label_count < min_count:
        itemsets = literal_frame(
            basket_labels.sparkSession, [], "items array<string>, freq bigint"
        )
    else:
        # FPGrowth rounds minSupport * count up; subtract 0.5 to guard against floating-point error.
        fp_growth = FPGrowth(minSupport=(min_count - 0.5) / multi_label_count)
        itemsets = fp_growth.fit(baskets.where("size(items) > 1")).freqItemsets
    return itemsets.where("size(items) > 1").selectExpr(
        "sort_array(items) AS labels",
        "freq AS basket_count",
        f"try_divide(freq, {total_count}) AS support",
    )
