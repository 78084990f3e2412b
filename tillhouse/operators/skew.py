"""Skew-aware joins for data in which one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which is not the case when joining to an aggregate. Salting works for every plan.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.runtime.sizes import is_broadcastable

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20

# Any key beyond this limit has under 1/200 of the rows, which a regular shuffle can handle.
MAX_HOT_KEYS = 200

# Use several salts per shuffle partition to even out hash collisions.
SALTS_PER_PARTITION = 4

# Size estimates are in Parquet bytes; rows with a repeated key are many times larger in a shuffle.
PARQUET_COMPRESSION_RATIO = 5

_SALT_COLUMN = "_salt"


class HotKeySampler:
    """Detects hot values for several keys of a DataFrame in a single, lazy sampling pass."""

    def __init__(self, df: DataFrame, *keys: Sequence[str]):
        self.frame = df
        self._keys = [list(key) for key in keys]

    def hot(self, key: Sequence[str]) -> list[int]:
        """Return hashes of the key values that would each fill at least half a shuffle partition."""
        counts = [
            row for row in self._tallies if row.number == self._keys.index(list(key))
        ]
        sample_size = max((row.sampled for row in counts), default=0)
        threshold = sample_size / (2 * _get_shuffle_partitions(self.frame))
        return [
            row.value
            for row in counts
            if row.value is not None and row.sampled >= threshold
        ]

    @cached_property
    def _tallies(self) -> list[Row]:
        hashes = array(*(xxhash64(*key) for key in self._keys))
        return (
            self.frame.select(hashes.alias("hashes"))
            .sample(SAMPLE_FRACTION, seed=0)
            .selectExpr("posexplode(hashes) AS (number, value)")
            .groupingSets([["number", "value"], ["number"]], "number", "value")
            .agg(expr("count(*) AS sampled"))
            .where(f"sampled >= {MIN_SAMPLED_ROWS}")
            .orderBy(desc("sampled"), "value")
            .take(len(self._keys) * (1 + MAX_HOT_KEYS))
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of a single key's hot values. See :meth:`HotKeySampler.hot`."""
    return HotKeySampler(df, keys).hot(keys)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: Sequence[int],
) -> DataFrame:
    """Join on ``keys``, salting ``hot_keys`` and replicating their lookup rows for every salt.

    The salt is derived from the row's input partition ID. This spreads even identical rows and,
    unlike a random salt, is stable across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copied lookup rows")
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    num_salts = SALTS_PER_PARTITION * _get_shuffle_partitions(df)
    is_hot = _hash_keys_with_schema(df, keys).isin(list(hot_keys))
    row_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        df.withColumn(_SALT_COLUMN, row_salt)
        .join(lookup.withColumn(_SALT_COLUMN, lookup_salts), [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | HotKeySampler | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a ``lookup`` with few rows per key.

    Salting is skipped if either side is small. Otherwise, hot keys are detected from ``keys_like``
    (a cheaper DataFrame with the same keys, or a :class:`HotKeySampler`), defaulting to ``df``.
    """
    source = df if keys_like is None else keys_like
    sampler = (
        source if isinstance(source, HotKeySampler) else HotKeySampler(source, keys)
    )
    skip_salting = is_broadcastable(
        sampler.frame, PARQUET_COMPRESSION_RATIO
    ) or is_broadcastable(lookup)
    return salted_join(df, lookup, keys, how, [] if skip_salting else sampler.hot(keys))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy data across all cores, where Spark would use one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def _hash_keys_with_schema(df: DataFrame, keys: Sequence[str]) -> Column:
    # Equal numbers of different widths hash differently, so cast both sides to the same key types.
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
