"""Upsert and delete support for stored tables, which plain Parquet lacks."""

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.predicates import all_of
from tillhouse.operators.duplicates import keep_latest
from tillhouse.operators.skew import skew_aware_join
from tillhouse.runtime.sizes import estimate_size_bytes
from tillhouse.sources.tables import StoredTable, drop_metadata_columns

# The first folder of a version holds the base rows; each subsequent folder holds one delta.
_SETTLED, _PENDING = slice(1), slice(1, None)

_MAX_PENDING_RATIO = 0.25

# Up to this many lookup keys are pushed down to the Parquet scan; larger sets use a semi join.
MAX_LISTED_KEYS = 500

_CHANGE_NO_COLUMN = "_change_no"
_DELETED_COLUMN = "_deleted"


class KeyedTable:
    """A merge-on-read table with one row per key, whose write cost scales with the change size.

    Changes are appended as deltas that override older rows on read. When more than ``max_pending``
    deltas accumulate, they are compacted into one, or into the base data if they are large relative
    to it. Files are sorted by key so that selective lookups skip most Parquet pages.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_pending: int = 8
    ):
        self._keys = list(keys)
        self._table = StoredTable(spark, path, self._keys)
        self._max_pending = max_pending

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._table.exists()

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtering the first key by single-column ``among``."""
        version = self._table.version()
        key_filter = _make_key_filter(self._keys[0], among)

        def read_folders(folder_slice: slice) -> DataFrame:
            return key_filter(self._table.read(version.part(folder_slice)))

        current_df = read_folders(_SETTLED)
        if version.folders[_PENDING]:
            delta_df = read_folders(_PENDING)
            join_condition = all_of(
                current_df[key].eqNullSafe(delta_df[key]) for key in self._keys
            )
            latest_df = keep_latest(delta_df, self._keys, [_CHANGE_NO_COLUMN]).where(
                f"NOT {_DELETED_COLUMN}"
            )
            current_df = current_df.join(
                delta_df, join_condition, "left_anti"
            ).unionByName(latest_df)
        return current_df.drop(_CHANGE_NO_COLUMN, _DELETED_COLUMN)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._table.replace(
            self._sorted(_add_change_metadata(df, 0)), batch_id=batch_id
        )

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert the rows in ``upserts`` and delete the keys in ``deletes``.

        Keys must be unique across both inputs. Key columns missing from ``deletes`` are treated as
        null. A plain stored table becomes keyed without a rewrite; new columns extend the schema.
        """
        if not self.exists():
            self.replace(upserts, batch_id)
            return
        if self._table.includes(batch_id):
            return
        change_no = len(self._table.version().folders)
        delta_df = _add_change_metadata(upserts, change_no)
        if deletes is not None:
            tombstones_df = _add_change_metadata(deletes, change_no, deleted=True)
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._table.append(self._sorted(self._admit(delta_df)), batch_id)
        if change_no > self._max_pending:
            self._compact()

    def _admit(self, delta_df: DataFrame) -> DataFrame:
        """Align a delta with the table schema, evolving the schema if the delta adds columns."""
        version = self._table.version()
        stored_df = self._table.read()
        delta_df = stored_df.limit(0).unionByName(delta_df, allowMissingColumns=True)
        if delta_df.columns != stored_df.columns:
            schema = delta_df.schema.jsonValue()
            self._table.commit(
                dataclasses.replace(version, schema=schema, merge_keys=self._keys)
            )
        return delta_df

    def _compact(self) -> None:
        version = self._table.version()
        base_df = self._table.read(version.part(_SETTLED))
        delta_df = self._table.read(version.part(_PENDING))
        if estimate_size_bytes(delta_df) < _MAX_PENDING_RATIO * estimate_size_bytes(
            base_df
        ):
            latest_df = keep_latest(
                delta_df, self._keys, [_CHANGE_NO_COLUMN]
            ).withColumn(_CHANGE_NO_COLUMN, lit(1))
            self._table.rewrite(self._sorted(latest_df), version.folders[_SETTLED])
        else:
            repartitioned_df = _add_change_metadata(self.read(), 0).repartitionByRange(
                *self._keys
            )
            self._table.rewrite(self._sorted(repartitioned_df))

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._keys)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the stored or keyed table at ``path``."""
    table = StoredTable(spark, path)
    version = table.version()
    keyed_table = version.merge_keys and KeyedTable(spark, path, version.merge_keys)
    return drop_metadata_columns(
        keyed_table.read() if keyed_table else table.read(version)
    )


def _make_key_filter(
    key: str, among: DataFrame | None
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that filters rows to the requested keys ahead of downstream shuffles."""
    if among is None:
        return lambda df: df
    keys_df = among.toDF(key).dropna().distinct()
    key_values = [row[key] for row in keys_df.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        predicate = col(key).isin(key_values)
        return lambda df: df.where(predicate)
    return lambda df: skew_aware_join(df, keys_df, [key], "left_semi").select(
        *df.columns
    )


def _add_change_metadata(
    df: DataFrame, change_no: int, deleted: bool = False
) -> DataFrame:
    return df.withColumns(
        {_CHANGE_NO_COLUMN: lit(change_no), _DELETED_COLUMN: lit(deleted)}
    )
