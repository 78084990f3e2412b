"""Edit-distance similarity self-join that avoids comparing all pairs of strings.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one segment unchanged, with
a bounded offset. Strings are therefore joined on segments and only candidate pairs are compared.
See Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011).

Segments shared by many strings (hot keys) still produce too many candidates. Those strings are
grouped by wildcard pattern instead, at a per-string cost that depends on length, not group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from tillhouse.operators.skew import repartition_across_cores
from tillhouse.runtime.workspace import materialize


def find_edit_distance_edges(
    df: DataFrame, text_column: str, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return enough edges (``one``, ``other``) to connect all strings within ``max_edits`` edits.

    Only strings with the same ``blocking_keys`` are linked. The result may contain duplicate edges.
    """
    strings = (
        df.select(*blocking_keys, col(text_column).alias("one")).dropna().distinct()
    )
    index, probes = _build_segments(strings, blocking_keys, max_edits)
    join_keys = [*blocking_keys, "size", "segment_no", "segment"]
    patterns_per_string = f"pow(2 * size + 1, {max_edits})"
    hot_keys = materialize(
        index.groupBy(*join_keys)
        .count()
        .where(f"count > {patterns_per_string}")
        .drop("count")
    )
    verified_edges = (
        probes.join(index.join(hot_keys, join_keys, "left_anti"), join_keys)
        .where(f"levenshtein(one, other, {max_edits}) > 0")
        .select(*blocking_keys, "one", "other")
    )
    if hot_keys.isEmpty():
        return verified_edges
    hot_key_strings = probes.join(hot_keys, join_keys, "left_semi").select(
        *blocking_keys, "one"
    )
    return verified_edges.unionByName(
        _find_edges_by_pattern(hot_key_strings, blocking_keys, max_edits)
    )


def _build_segments(
    strings: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> tuple[DataFrame, DataFrame]:
    """Build the segment index and the probe substrings used to look up similar strings in it."""
    exploded = strings.withColumn(
        "segment_no", expr(f"explode(sequence(0, {max_edits}))")
    )
    key_columns = [*blocking_keys, "size", "segment_no"]

    def segment_expr(shift: str) -> str:
        start = f"int(segment_no * size DIV {max_edits + 1})"
        end = f"int((segment_no + 1) * size DIV {max_edits + 1})"
        return f"substring(one, {start} + {shift} + 1, {end} - {start}) AS segment"

    with_size = exploded.withColumn("size", length("one"))
    # Each string probes for matches of equal or shorter length. Edits before a segment bound its
    # shift, and edits after it bound how far the shift can be from the length difference.
    min_shift = f"greatest(-segment_no, longer_by - ({max_edits} - segment_no))"
    max_shift = f"least(segment_no, longer_by + ({max_edits} - segment_no))"
    probes = (
        exploded.withColumn("longer_by", expr(f"explode(sequence(0, {max_edits}))"))
        .withColumn("size", expr("length(one) - longer_by"))
        .withColumn("shift", expr(f"explode(sequence({min_shift}, {max_shift}))"))
        .selectExpr(*key_columns, segment_expr("shift"), "one")
    )
    return with_size.selectExpr(*key_columns, segment_expr("0"), "one AS other"), probes


def _find_edges_by_pattern(
    strings: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Link each string to the lexicographically smallest one matching the same wildcard pattern.

    A pattern has one wildcard per edit, each matching zero or one character. Two strings are within
    ``max_edits`` edits if and only if they share a pattern, so no pairwise comparison is needed.
    """
    patterns = (
        repartition_across_cores(strings, "one")
        .distinct()
        .selectExpr("*", "array() AS pieces", "one AS rest")
    )
    for _ in range(max_edits):
        # Even positions are gaps between characters; odd positions are characters.
        wildcard_positions = patterns.withColumn(
            "at", expr("explode(sequence(0, 2 * length(rest)))")
        )
        patterns = wildcard_positions.withColumns(
            {
                "pieces": expr("concat(pieces, array(left(rest, int(at DIV 2))))"),
                "rest": expr("substring(rest, int((at + 1) DIV 2) + 1)"),
            }
        )
    representative = F.min("one").over(
        Window.partitionBy("rest", "pieces", *blocking_keys)
    )
    return patterns.select(*blocking_keys, "one", representative.alias("other")).where(
        "one != other"
    )
