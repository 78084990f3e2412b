"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement. Here, each write goes to a
new folder, then appends a one-line commit record listing the active folders. Readers use the
latest commit. Unreferenced files are retained for readers that are still using them.

Data folders live under a hidden directory so that a tool reading the table path directly cannot
combine multiple versions. Use :mod:`tillhouse.sources.published` to expose data to such tools.
"""

import dataclasses
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.columns import quoted
from tillhouse.functions.ids import pack_ids, unpack_ids
from tillhouse.runtime import files
from tillhouse.runtime.journal import CommitLog
from tillhouse.runtime.workspace import write_parquet
from tillhouse.schemas import SALE_ID_COLUMNS

# Prefix of internal metadata columns, which jobs use to maintain a table and readers do not see.
METADATA_PREFIX = "lake__"

# An append triggers compaction when the table exceeds this many folders.
MAX_FOLDERS = 16

_DATA_FOLDER = "_data"

# Spark's folder name for the partition of null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when a required table has no committed version."""


@dataclasses.dataclass(frozen=True)
class Version:
    """A table snapshot. ``batch_id`` is the last micro-batch that it includes."""

    folders: list[str]
    schema: dict
    partition_by: str | None = None
    batch_id: int | None = None
    merge_keys: list[str] | None = None

    def part(self, folder_slice: slice) -> "Version":
        """Return a copy of this version restricted to a slice of its folders."""
        return dataclasses.replace(self, folders=self.folders[folder_slice])


class StoredTable:
    """A Parquet table with atomic writes.

    A write with a ``batch_id`` is skipped if that batch is already committed, giving exactly-once
    semantics across stream restarts. ``merge_keys`` is set when this table backs a keyed table.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge_keys: list[str] | None = None
    ):
        self.spark = spark
        self.path = path
        self._merge_keys = merge_keys
        self._versions = CommitLog(spark, f"{path}/_versions")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.latest() is not None

    def version(self) -> Version:
        """Return the current version."""
        record = self._versions.latest()
        if record is None:
            raise MissingTableError(f"No complete table at {self.path}")
        return Version(**record)

    def includes(self, batch_id: int | None) -> bool:
        """Return whether the given micro-batch has already been committed."""
        if batch_id is None:
            return False
        last_batch_id = (self._versions.latest() or {}).get("batch_id")
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the current or given version, isolated from later writes."""
        version = version or self.version()
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema)
        paths = [f"{self.path}/{folder}" for folder in version.folders]
        if version.partition_by and paths:
            partitioned_df = reader.option(
                "basePath", f"{self.path}/{_DATA_FOLDER}"
            ).parquet(*paths)
            return partitioned_df.select(*map(quoted, schema.names))
        return reader.parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the table with ``df``, partitioned by ``partition_by`` if given."""
        if not self.includes(batch_id):
            self.commit(
                dataclasses.replace(self.draft(df, partition_by), batch_id=batch_id)
            )

    def draft(self, df: DataFrame, partition_by: str | None = None) -> Version:
        """Write an uncommitted version that can be read and validated before :meth:`commit`."""
        folders = self._write(df, partition_by)
        schema = df.schema.jsonValue()
        return Version(folders, schema, partition_by, merge_keys=self._merge_keys)

    def commit(self, version: Version) -> None:
        """Commit ``version``, making it visible to readers."""
        self._versions.append(dataclasses.asdict(version))

    def rewrite(self, df: DataFrame, keeping: Sequence[str] = ()) -> None:
        """Replace all folders except ``keeping`` with ``df``, preserving the last batch ID."""
        current = self.version()
        folders = [*keeping, *self._write(df, current.partition_by)]
        self.commit(dataclasses.replace(current, folders=folders))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, creating the table if needed. An empty batch adds no folder."""
        if not self.exists():
            self.replace(df, batch_id=batch_id)
        elif not self.includes(batch_id):
            current = self.version()
            new_folders = [] if df.isEmpty() else self._write(df, current.partition_by)
            folders = current.folders + new_folders
            last_batch_id = current.batch_id if batch_id is None else batch_id
            self.commit(
                dataclasses.replace(current, folders=folders, batch_id=last_batch_id)
            )
            if len(folders) > MAX_FOLDERS and not (
                current.merge_keys or current.partition_by
            ):
                self._merge_small_folders()

    def replace_partitions(self, df: DataFrame, values: Iterable[object]) -> None:
        """Overwrite the partitions in ``values`` (dates, integers or strings) with ``df``.

        A listed partition with no rows in ``df`` is dropped. The files of all other
        partitions are neither read nor written.
        """
        current = self.version()
        if current.partition_by is None:
            raise ValueError(f"The table at {self.path} is not partitioned")
        target_partitions = {
            _NULL_PARTITION if value is None else str(value) for value in values
        }
        new_folders = self._write(df, current.partition_by)
        if (
            unexpected_partitions := set(map(_parse_partition_value, new_folders))
            - target_partitions
        ):
            raise ValueError(
                f"Rows fall outside the partitions to replace: {sorted(unexpected_partitions)}"
            )
        retained_folders = [
            folder
            for folder in current.folders
            if _parse_partition_value(folder) not in target_partitions
        ]
        self.commit(
            dataclasses.replace(current, folders=retained_folders + new_folders)
        )

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the current version, as candidates for retention cleanup.

        They may still be in use by a running reader or writer, or be pinned by a release.
        """
        active_folders = {folder.split("/")[1] for folder in self.version().folders}
        all_folders = files.list_names(self.spark, f"{self.path}/{_DATA_FOLDER}")
        return [
            f"{self.path}/{_DATA_FOLDER}/{name}"
            for name in all_folders
            if name not in active_folders
        ]

    def _merge_small_folders(self) -> None:
        """Compact the newest folders, stopping at one that exceeds their combined size.

        A row is rewritten only when its folder roughly doubles: logarithmic write amplification.
        """
        version = self.version()
        sizes = [
            files.get_size_bytes(self.spark, f"{self.path}/{folder}")
            for folder in version.folders
        ]
        start = len(sizes) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        recent_df = self.read(version.part(slice(start, None)))
        self.rewrite(recent_df.hint("rebalance"), keeping=version.folders[:start])

    def _write(self, df: DataFrame, partition_by: str | None) -> list[str]:
        folder = f"{_DATA_FOLDER}/write={uuid.uuid4()}"
        path = f"{self.path}/{folder}"
        if partition_by is None:
            write_parquet(df, path)
            return [folder]
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced_df = pack_ids(df, SALE_ID_COLUMNS).hint("rebalance", partition_by)
        write_parquet(unpack_ids(rebalanced_df, SALE_ID_COLUMNS), path, partition_by)
        return [f"{folder}/{name}" for name in files.list_names(self.spark, path)]


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop the internal metadata columns that should not be exposed to readers."""
    return df.drop(*(name for name in df.columns if name.startswith(METADATA_PREFIX)))


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])
