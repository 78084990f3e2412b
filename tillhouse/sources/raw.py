"""Read-only access to the bronze layer, which holds the raw exports as delivered."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import files
from tillhouse.schemas import TABLE_SCHEMAS, LINE_NO_COLUMN, RAW_TABLES, to_ddl
from tillhouse.sources import drops
from tillhouse.sources.csv import fail_on_parse_errors, scan_csv


@dataclass(frozen=True)
class RawSource:
    """A folder of raw exports, each a file or folder named ``NAME.parquet`` or ``NAME.csv``.

    An export that arrives as many small files may also be a drop folder, such as ``source=reviews``
    for ``raw_reviews``.

    :param file_names: file name overrides, such as ``{"raw_orders": "orders_2024.csv"}``.
    :param keep_empty: whether CSV files distinguish empty strings from null and use no null tokens.
    :param single_line: the exports that have no line breaks in quoted fields. Only their CSV files
        can be split across multiple tasks.
    """

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    keep_empty: bool = False
    single_line: Collection[str] = ()

    def read(self, name: str) -> DataFrame:
        """Read an export's declared columns by name, failing on malformed records."""
        return fail_on_parse_errors(self.scan(name))

    def scan(self, name: str) -> DataFrame:
        """Read all records of an export. CSV records include a column that flags parse errors."""
        columns = TABLE_SCHEMAS[name]
        path = self._locate(name)
        if path.endswith(".parquet"):
            return self.spark.read.schema(to_ddl(columns)).parquet(path)
        if path.endswith(get_drop_folder_name(name)):
            return drops.parse_records(drops.read_files(self.spark.read, path), columns)
        return scan_csv(
            self.spark,
            path,
            columns,
            keep_empty=self.keep_empty,
            multi_line=name not in self.single_line,
            ordinal=LINE_NO_COLUMN if LINE_NO_COLUMN in columns else None,
        )

    def contents(self) -> dict[str, DataFrame]:
        """Return all nine exports by name, without the line number column."""
        return {name: self.read(name).drop(LINE_NO_COLUMN) for name in RAW_TABLES}

    def _locate(self, name: str) -> str:
        override = self.file_names.get(name)
        candidates = (
            [override]
            if override
            else [f"{name}.parquet", f"{name}.csv", get_drop_folder_name(name)]
        )
        for candidate in candidates:
            if files.exists(self.spark, f"{self.folder}/{candidate}"):
                return f"{self.folder}/{candidate}"
        raise FileNotFoundError(f"{self.folder} has no {' or '.join(candidates)}")


def get_drop_folder_name(name: str) -> str:
    """Return the drop folder name for an export."""
    return f"source={name.removeprefix('raw_')}"
