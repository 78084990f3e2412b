"""Scratch storage in the cluster's shared folder, where data survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import files
from tillhouse.runtime.session import settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, shuffle files stay on the executors until JVM garbage collection triggers cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_folder: str | None = None) -> str:
    """Return ``output_folder`` if given, otherwise a unique output path in the shared folder."""
    return (
        output_folder
        or f"{get_shared_folder(spark)}/tillhouse/output-{uuid.uuid4().hex}"
    )


def make_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder for intermediate data that is deleted when the application exits."""
    return files.make_temporary_folder(spark, f"{get_shared_folder(spark)}/tillhouse")


def write_parquet(frame: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Parquet to a new folder using Zstandard, which, unlike Snappy, compresses random IDs."""
    frame.write.parquet(path, partitionBy=partition_by, compression="zstd")


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to the shared folder.

    Unlike a checkpoint, Parquet allows downstream column pruning and gives the optimizer accurate
    size statistics, so estimation errors do not compound across loop iterations.
    """
    spark = frame.sparkSession
    return _read_back_parquet(spark, frame, f"{make_scratch_folder(spark)}/rows")


@contextmanager
def staged(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so streaming jobs do not leak files."""
    with files.temporary_path(spark, f"{get_shared_folder(spark)}/tillhouse") as path:
        write_parquet(frame, path)
        yield spark.read.schema(frame.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` that limits disk usage in large multi-step jobs.

    Each step's shuffle files are deleted once its table is written. The tables are deleted when
    the context exits.
    """
    parent = f"{get_shared_folder(spark)}/tillhouse"
    with files.temporary_path(spark, parent) as folder, settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS
    ):
        yield lambda frame: _read_back_parquet(
            spark, frame, f"{folder}/{uuid.uuid4().hex}"
        )


def _read_back_parquet(spark: SparkSession, frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
