"""Publish plain folders of files at fixed paths for external tools.

New output is staged in a hidden folder next to the target path and renamed into place once complete.
The previous output is archived alongside it for a retention job to remove. Renaming a folder is
atomic on HDFS and on local and most hierarchical file systems, but not on plain object stores.
"""

import uuid
from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.columns import quoted
from tillhouse.runtime import files
from tillhouse.runtime.session import map_concurrently

# Marks a folder as managed by this module. Readers ignore hidden files.
_PUBLISHED_MARKER = ".published"


def publish(spark: SparkSession, *steps: Mapping[str, Callable[[str], object]]) -> None:
    """Run each writer against a staging folder, then move its output to the target path.

    Steps run in order, and writers within a step run concurrently. No target changes unless all
    writers succeed. Raises ``FileExistsError`` if a non-empty target lacks the published marker.
    """
    writers = {path: writer for step in steps for path, writer in step.items()}
    for path in writers:
        has_content = (
            files.exists(spark, path) and files.get_size_bytes(spark, path) > 0
        )
        if has_content and not files.exists(spark, f"{path}/{_PUBLISHED_MARKER}"):
            raise FileExistsError(f"{path} holds files that were not published here")
    with ExitStack() as stack:
        temp_contexts = (
            files.temporary_path(spark, _get_versions_folder(spark, path, "_drafts"))
            for path in writers
        )
        staging_paths = dict(
            zip(writers, map(stack.enter_context, temp_contexts), strict=True)
        )
        for step in steps:
            map_concurrently(
                spark, lambda path: writers[path](staging_paths[path]), step
            )
        for path, staging_path in staging_paths.items():
            files.create_file_atomically(
                spark, f"{staging_path}/{_PUBLISHED_MARKER}", b""
            )
            if files.exists(spark, path):
                files.move(
                    spark,
                    path,
                    f"{_get_versions_folder(spark, path, '_superseded')}/{uuid.uuid4().hex}",
                )
            files.move(spark, staging_path, path)


def publish_as_view(df: DataFrame, path: str, view_name: str) -> None:
    """Publish a DataFrame as Parquet and register a persistent view over it in the catalog."""
    spark = df.sparkSession
    publish(spark, {path: df.write.parquet})
    location = quoted(files.qualify_path(spark, path))
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(view_name)} AS SELECT * FROM parquet.{location}"
    )


def _get_versions_folder(spark: SparkSession, path: str, subfolder: str) -> str:
    """Create and return a hidden folder next to ``path`` for its staged or superseded versions."""
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    files.make_folder(spark, f"{parent}/{subfolder}/{name}")
    return f"{parent}/{subfolder}/{name}"
