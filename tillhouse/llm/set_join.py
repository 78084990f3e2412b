"""Exact, size-aware Jaccard similarity self-join, based on Deng, Tao and Li (SIGMOD 2018).

With elements sorted by ascending frequency, two similar sets must share two elements in their short
prefixes. A *small* set enumerates all two-element subsets of its prefix and joins on them. A
*large* set would have too many subsets, so it scans the inverted lists of its prefix and keeps sets
that match at least twice. The size boundary between the two is chosen to minimize estimated cost.

Clusters of near duplicates would still produce quadratically many pairs. To avoid this, each set in
a long list is first compared with a pivot, the list's most typical set. Pairs within the resulting
connected components are then skipped.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import skew_aware_join
from tillhouse.runtime.workspace import Materializer

# Inverted lists with more sets than this are pre-clustered around a pivot.
CROWD = 12


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold as an integer percentage, with checks for the overlap it requires."""

    percent: int

    def __post_init__(self) -> None:
        # Distinct similar sets are only guaranteed to share two elements above 50%.
        if not 50 < self.percent <= 100:
            raise ValueError(
                f"The similarity must be from 51 to 100 percent: {self.percent}"
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with this overlap meet the threshold."""
        return (
            overlap.cast("long") * (100 + self.percent)
            >= (size + other_size) * self.percent
        )

    def possible(self, overlap: Column, size: Column) -> Column:
        """Return whether a set could meet the threshold with any other set, given this overlap."""
        return overlap.cast("long") * 100 >= size * self.percent


def find_connecting_edges(
    sets: DataFrame,
    threshold: JaccardThreshold,
    materialize: Materializer,
    boundary: int | None = None,
) -> DataFrame:
    """Return enough similar pairs (``set_id``, ``other_id``) to preserve all connected components.

    ``sets`` has one row of ``set_id``, ``size`` and ``elements`` per distinct set. Sets with a size
    below ``boundary`` are treated as small. By default, the boundary minimizes estimated cost.
    """
    ranked = materialize(_rank_elements(sets, threshold))
    pivot_edges = materialize(
        _verify_pairs(_generate_pivot_pairs(ranked, threshold), ranked, threshold)
    )
    prefixes = materialize(
        _get_cross_group_prefixes(ranked, connected_components(pivot_edges), threshold)
    )
    if boundary is None:
        boundary = choose_min_cost_boundary(prefixes)
    candidates = _generate_candidate_pairs(
        materialize(_build_signatures(prefixes, boundary, threshold)),
        threshold,
        materialize,
    )
    return pivot_edges.unionByName(_verify_pairs(candidates, ranked, threshold))


def choose_min_cost_boundary(prefixes: DataFrame) -> int:
    """Return the power-of-two size below which subset enumeration is cheaper than list scans."""
    costs = (
        prefixes.groupBy(expr("length(bin(size)) AS bits"))
        .agg(
            expr(
                "sum(size(prefix) / 2 * (size(prefix) - 1) - list_entries) AS extra_work"
            )
        )
        .collect()
    )
    costs.sort()
    cumulative_costs = itertools.accumulate(row.extra_work for row in costs)
    return min(
        [(0, 0), *zip(cumulative_costs, (1 << row.bits for row in costs), strict=True)]
    )[1]


def _rank_elements(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Sort each set's shared ``elements`` rarest first, dropping sets with too few to match.

    The ``typical`` score is high when even a set's rarest elements are frequent.
    """
    postings = sets.select("set_id", "size", explode("elements").alias("element"))
    frequencies = (
        postings.groupBy("element")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
    )
    size, ranked = col("size"), col("ranked")
    prefix = F.slice(ranked, 1, _prefix_length(F.size(ranked), threshold))
    log_frequency_sum = aggregate(
        prefix["holders"], lit(0.0), lambda acc, n: acc + log(n)
    )
    return (
        skew_aware_join(postings, frequencies, ["element"])
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(sort_array(collect_list(struct("holders", "element"))).alias("ranked"))
        .where(threshold.possible(F.size(ranked), size))
        .select(
            "set_id",
            "size",
            ranked["element"].alias("elements"),
            (log_frequency_sum / _prefix_length(size, threshold)).alias("typical"),
        )
    )


def _prefix_length(num_elements: Column, threshold: JaccardThreshold) -> Column:
    """Return the prefix length within a set's last ``num_elements`` elements.

    The prefix contains the first two elements shared with any similar set.
    """
    return (num_elements - expr(f"(size * {threshold.percent} + 99) div 100") + 2).cast(
        "int"
    )


def _build_prefix_postings(ranked: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return one row per prefix element.

    ``room`` is the upper bound on the overlap if that element is the second one shared.
    """
    num_shared = F.size("elements")
    prefix = F.slice("elements", 1, _prefix_length(num_shared, threshold))
    return (
        ranked.withColumn("room", num_shared + 1)
        .select("*", posexplode(prefix).alias("position", "element"))
        .withColumn("room", col("room") - col("position"))
        .drop("elements", "position")
    )


def _generate_pivot_pairs(ranked: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    postings = _build_prefix_postings(ranked, threshold)
    pivots = (
        postings.groupBy("element")
        .agg(count("*").alias("holders"), max_by("set_id", "typical").alias("other_id"))
        .where(f"holders > {CROWD}")
    )
    pairs = skew_aware_join(postings, pivots, ["element"]).select("set_id", "other_id")
    return pairs.where("set_id != other_id").distinct()


def _get_cross_group_prefixes(
    ranked: DataFrame, components: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return each set's component (``group``) and the ``prefix`` elements shared across groups.

    ``list_entries`` estimates the cost of scanning their inverted lists: one per indexed group.
    """
    grouped = ranked.join(components.toDF("set_id", "crowd"), "set_id", "left")
    postings = _build_prefix_postings(grouped, threshold).select(
        "set_id", "size", "element", "room", coalesce("crowd", "set_id").alias("group")
    )
    num_indexed_groups = count_distinct(when(_is_indexable(threshold), col("group")))
    list_stats = (
        postings.groupBy("element")
        .agg(
            num_indexed_groups.alias("groups"), expr("min(group) < max(group) AS mixed")
        )
        .where("mixed AND groups > 0")
    )
    skew_probe = _build_prefix_postings(ranked, threshold)
    return (
        skew_aware_join(postings, list_stats, ["element"], keys_like=skew_probe)
        .groupBy("set_id", "size", "group")
        .agg(
            sort_array(collect_list(struct("room", "element")), asc=False).alias(
                "prefix"
            ),
            F.sum("groups").alias("list_entries"),
        )
        .where("size(prefix) > 1")
    )


def _build_signatures(
    prefixes: DataFrame, boundary: int, threshold: JaccardThreshold
) -> DataFrame:
    """Build the candidate join keys, each representing one or two shared elements (``hits``).

    In each pair, the larger set ``probes`` and the smaller is indexed (``listed``) under fewer
    keys. Small sets are also indexed by single elements if they could match a large set by size.
    """
    size = col("size")
    is_small = col("size") < boundary
    set_cols = ["set_id", "size", "group"]
    subsets = (
        prefixes.where(is_small)
        .select(*set_cols, "prefix", posexplode("prefix").alias("position", "second"))
        .select(
            *set_cols,
            "second",
            explode(F.slice("prefix", 1, "position")).alias("first"),
        )
        .selectExpr(
            *set_cols, "second.room", "xxhash64(first.element, second.element) AS key"
        )
        .withColumns({"hits": lit(2), "probes": lit(True)})
    )
    elements = (
        prefixes.where(threshold.possible(size, lit(boundary).cast("long")))
        .select(*set_cols, inline("prefix").alias("room", "key"))
        .withColumns({"hits": lit(1), "probes": ~is_small})
    )
    signatures = subsets.unionByName(elements).withColumn(
        "listed", _is_indexable(threshold)
    )
    return signatures.where("probes OR listed")


def _is_indexable(threshold: JaccardThreshold) -> Column:
    """Return whether a posting's overlap bound allows a match with an equal-sized or larger set."""
    return threshold.reached(col("room"), col("size"), col("size"))


def _generate_candidate_pairs(
    signatures: DataFrame, threshold: JaccardThreshold, materialize: Materializer
) -> DataFrame:
    """Return cross-group pairs that share two prefix elements and pass the positional filter.

    Inverted lists are scanned by group, so a probe skips its own group in a single step.
    """
    size = col("size")
    other_size = col("other_size")
    can_match = threshold.reached(least("room", "other_room"), size, other_size)
    index_entries = signatures.where("listed").selectExpr(
        "key",
        "group AS other_group",
        "set_id AS other_id",
        "size AS other_size",
        "room AS other_room",
    )
    group_bounds = index_entries.groupBy("key", "other_group").agg(
        F.min(other_size).alias("other_size"), F.max("other_room").alias("other_room")
    )
    group_matches = materialize(
        skew_aware_join(signatures.where("probes"), group_bounds, ["key"])
        .where((col("group") != col("other_group")) & (other_size <= size) & can_match)
        .select("key", "other_group", "set_id", "size", "room", "hits")
    )
    return (
        group_matches.join(index_entries, ["key", "other_group"])
        .where("other_size < size OR other_size = size AND other_id < set_id")
        .where(can_match & threshold.possible(other_size, size))
        .groupBy("set_id", "other_id")
        .agg(F.sum("hits").alias("hits"))
        .where("hits >= 2")
    )


def _verify_pairs(
    pairs: DataFrame, ranked: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Keep pairs that meet the threshold. Adaptive execution handles join skew on ``other_id``."""
    left = ranked.select("set_id", "size", "elements")
    right = left.toDF("other_id", "other_size", "other_elements")
    overlap = F.size(array_intersect("elements", "other_elements"))
    return (
        pairs.join(left, "set_id")
        .join(right, "other_id")
        .where(threshold.reached(overlap, col("size"), col("other_size")))
        .select("set_id", "other_id")
    )
