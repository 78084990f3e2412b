"""Exact quantiles without collecting a whole column into a single task."""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    median,
    percentile_approx,
    struct,
    when,
)

from tillhouse.functions.columns import quoted
from tillhouse.runtime.sizes import is_broadcastable

# A quantile sketch splits a range into this many buckets, accurate to a tenth of a bucket.
_NUM_BUCKETS = 200
_SKETCH_ACCURACY = 10 * _NUM_BUCKETS

MAX_CANDIDATES = 2_000


def number_or_null(name: str) -> Column:
    """Cast a numeric column to double, converting NaN to null."""
    return expr(f"nanvl(double({quoted(name)}), NULL)")


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str], max_candidates: int = MAX_CANDIDATES
) -> dict[str, float | None]:
    """Return each column's median, ignoring null and NaN. Even counts average the middle two.

    Spark's ``median`` holds all distinct values in one task, so it is only used for inputs known
    to be small. Otherwise, quantile sketches narrow the range around the median about 50x per pass
    until at most ``max_candidates`` distinct values remain. These are then counted exactly.
    """
    aliases = [f"value_{index}" for index in range(len(columns))]
    numeric_df = df.select(*map(number_or_null, columns)).toDF(*aliases)
    if is_broadcastable(numeric_df):
        return dict(
            zip(columns, numeric_df.agg(*map(median, aliases)).first(), strict=True)
        )

    brackets = dict.fromkeys(aliases, _Bracket())
    while True:
        summaries = numeric_df.agg(
            *(brackets[name].summary(name) for name in aliases)
        ).first()
        brackets = {name: brackets[name].narrowed(summaries[name]) for name in aliases}
        max_rows = max_candidates + 2 * len(aliases)
        counts = _count_clamped_values(numeric_df, brackets).take(max_rows + 1)
        if len(counts) <= max_rows:
            medians = (
                _median_from_counts([r for r in counts if r.slot == name])
                for name in aliases
            )
            return dict(zip(columns, medians, strict=True))


def compute_histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact interpolated quantiles per key from one row per key and distinct value.

    Intended for low-cardinality values such as whole days, where each key's histogram stays small
    regardless of row count. Additional ``aggregates`` are computed in the same aggregation.
    """
    window = Window.partitionBy(*keys)
    ranked = histogram.withColumns(
        {
            "_reached": F.sum(count_col).over(window.orderBy(value_col)),
            "_last": F.sum(count_col).over(window) - 1,
        }
    )

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("_reached") > position, col(value_col)))

    def interpolate(fraction: float) -> Column:
        position = col("_last") * fraction
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked.groupBy(*keys).agg(
        *(interpolate(fraction).alias(name) for name, fraction in quantiles.items()),
        *aggregates,
    )


@dataclass(frozen=True)
class _Bracket:
    """A closed interval guaranteed to contain the middle values of a column."""

    low: float = -math.inf
    high: float = math.inf

    def summary(self, name: str) -> Column:
        value = col(name)
        interior_value = when((value > self.low) & (value < self.high), value)
        fractions = expr(
            f"array({', '.join(f'{i / _NUM_BUCKETS}D' for i in range(_NUM_BUCKETS + 1))})"
        )
        return struct(
            count(value).alias("values"),
            count_if(value <= self.low).alias("before"),
            count(interior_value).alias("inside"),
            percentile_approx(interior_value, fractions, _SKETCH_ACCURACY).alias(
                "cuts"
            ),
        ).alias(name)

    def narrowed(self, summary: Row) -> "_Bracket":
        if not summary.inside:
            return self
        low_rank = (summary.values - 1) // 2 - summary.before
        high_rank = summary.values // 2 - summary.before
        # A margin of one bucket on each side covers the sketch's approximation error.
        low_index = min(_NUM_BUCKETS * low_rank // summary.inside - 1, _NUM_BUCKETS)
        high_index = max(
            math.ceil(_NUM_BUCKETS * (high_rank + 1) / summary.inside) + 1, 0
        )
        return _Bracket(
            summary.cuts[max(low_index, 0)] if low_rank >= 0 else self.low,
            (
                summary.cuts[min(high_index, _NUM_BUCKETS)]
                if high_rank < summary.inside
                else self.high
            ),
        )

    def clamp(self, name: str) -> Column:
        value = col(name)
        clamped = when(value < self.low, self.low).when(value > self.high, self.high)
        return clamped.otherwise(value)


def _count_clamped_values(df: DataFrame, brackets: Mapping[str, _Bracket]) -> DataFrame:
    """Count values after clamping them to their bracket, which preserves the median."""
    return (
        df.withColumns(
            {name: bracket.clamp(name) for name, bracket in brackets.items()}
        )
        .unpivot([], list(brackets), "slot", "value")
        .where("value IS NOT NULL")
        .groupBy("slot", "value")
        .agg(expr("count(*) AS copies"))
    )


def _median_from_counts(counts: Sequence[Row]) -> float | None:
    if not counts:
        return None
    sorted_rows = sorted(counts, key=lambda row: row.value)
    cumulative_counts = list(accumulate(row.copies for row in sorted_rows))
    lower = sorted_rows[
        bisect_right(cumulative_counts, (cumulative_counts[-1] - 1) // 2)
    ].value
    upper = sorted_rows[
        bisect_right(cumulative_counts, cumulative_counts[-1] // 2)
    ].value
    return lower if lower == upper else lower / 2 + upper / 2
