"""Data lake storage layout, and a catalog that reads stored tables or derives them on demand."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import truncate_to_month
from tillhouse.plans.layers import GOLD, LAYERS, SILVER, get_grain_table
from tillhouse.runtime import files
from tillhouse.runtime.journal import CommitLog
from tillhouse.runtime.workspace import resolve_output_folder
from tillhouse.sources.keyed import KeyedTable, read_table
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import METADATA_PREFIX, StoredTable, Version

log = logging.getLogger(__name__)

MONTH_PARTITION_COLUMN = f"{METADATA_PREFIX}month"

# Tables partitioned by the month of a column, so updates rewrite only the affected partitions.
MONTH_PARTITIONED_TABLES = {"fact_orders": "order_purchase_timestamp"}


class Lake:
    """A folder of stored tables: ``silver/``, ``gold/`` and ``marts/`` for everything else.

    If no folder is given, a new one is created in the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{LAYERS.get(name, 'marts')}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return a handle to a table, which may not exist yet."""
        return StoredTable(self.spark, self.path(name))

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a handle to a table that supports upserts on ``keys``."""
        return KeyedTable(self.spark, self.path(name), keys)

    def register_views(self) -> None:
        """Register every stored table as a temp view of the same name for ``spark.sql``."""
        for name in [*LAYERS, *files.list_names(self.spark, f"{self.folder}/marts")]:
            if self.table(name).exists():
                self.read(name).createOrReplaceTempView(name)

    def read(self, name: str) -> DataFrame:
        """Read a stored table."""
        return read_table(self.spark, self.path(name))

    def draft(self, name: str, df: DataFrame) -> Version:
        """Stage a table version that is not visible to readers until it is committed."""
        if name in MONTH_PARTITIONED_TABLES:
            with_month = df.withColumn(
                MONTH_PARTITION_COLUMN,
                truncate_to_month(MONTH_PARTITIONED_TABLES[name]),
            )
            return self.table(name).draft(
                with_month, partition_by=MONTH_PARTITION_COLUMN
            )
        return self.table(name).draft(df)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        self.table(name).commit(self.draft(name, df))
        log.info("Stored %s in %s", name, self.path(name))
        return self.read(name)

    def store_report(self, name: str, report: DataFrame) -> DataFrame:
        """Write a small result, such as one row per check, as a single file via :meth:`store`."""
        return self.store(name, report.coalesce(1))

    def record_figures(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log a job's metrics and append them to its run history."""
        log.info("%s: %s", name, metrics)
        self._figures(name).append(dict(metrics))

    def figures(self, name: str) -> dict | None:
        """Return the metrics from the latest run of a table's job."""
        return self._figures(name).latest()

    def _figures(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/figures/{name}")


class Catalog:
    """Resolves raw, silver and gold tables by name, deriving any not stored in the folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._raw = RawSource(spark, folder)
        self._lake = Lake(spark, folder)
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read all columns of a table."""
        if name not in self._frames:
            self._frames[name] = self._open(name)
        return self._frames[name]

    def select(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of a table.

        A gold table has the same rows as one silver table. If it is not stored and that table has
        all the columns, the joins are skipped, as Spark cannot infer that they add no rows.
        """
        if name in GOLD and not self._lake.table(name).exists():
            grain_df = self.read(get_grain_table(name))
            if set(columns) <= set(grain_df.columns):
                return grain_df.select(*columns)
        return self.read(name).select(*columns)

    def _open(self, name: str) -> DataFrame:
        if name not in LAYERS:
            return self._raw.read(name)
        if self._lake.table(name).exists():
            return self._lake.read(name)
        return (SILVER | GOLD)[name].derive(self.read)
