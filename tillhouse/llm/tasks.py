"""Helpers for running Python UDFs on executors over size-bounded Arrow blocks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tillhouse
from tillhouse.runtime import files
from tillhouse.runtime.workspace import make_scratch_folder

# Text bytes or list elements processed per block. Arrays of this size fit in the CPU cache.
BLOCK_SIZE = 1 << 19

_ARCHIVE_NAME = "tillhouse-library.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(tillhouse.__file__).parent
    is_zip_import = not package_dir.is_dir()
    with _DISTRIBUTION_LOCK:
        if is_zip_import or any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = f"{make_scratch_folder(spark)}/{_ARCHIVE_NAME}"
        files.create_file_atomically(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))


def make_block_udf(
    spark: SparkSession, func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps Arrow arrays to an array of the same length.

    Batches are split into blocks by the size of the first argument; a row is never split.
    """
    distribute_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # Spark passes multiple arguments as a tuple, but a single argument unwrapped.
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_block_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))

    return arrow_udf(process_batches, result_type)


def make_text_udf(
    spark: SparkSession, func: Callable[[str], object], result_type: str
) -> Callable[..., Column]:
    """Wrap a per-string function with :func:`make_block_udf`, passing nulls as empty strings."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def compute_block(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in to_python_strings(texts)], arrow_type)

    return make_block_udf(spark, compute_block, result_type)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def iter_block_slices(column: pa.Array) -> Iterator[slice]:
    """Split a string or list column into row slices of about ``BLOCK_SIZE`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    block_ids = np.cumsum(length_func(column).fill_null(0).to_numpy()) // BLOCK_SIZE
    offsets = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(column)]
    return map(slice, offsets, offsets[1:])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
