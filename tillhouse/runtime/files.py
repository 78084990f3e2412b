"""File utilities for any Hadoop-compatible file system available to Spark."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = (".", "_")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` with its file system scheme so that other programs can resolve it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to an Arrow file system URI for tasks that open files directly."""
    return to_arrow_uri(qualify_path(spark, path))


def to_arrow_uri(qualified_path: str) -> str:
    """Convert an already qualified path to an Arrow URI. See :func:`resolve_arrow_uri`."""
    return re.sub("^s3a:", "s3:", quote(qualified_path, safe=":/@"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list non-hidden files at ``path``, which may be a glob, in sorted order."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    pending = list(fs.globStatus(hadoop_path) or ())
    file_paths = []
    if not pending:
        raise FileNotFoundError(path)
    while pending:
        status = pending.pop()
        if status.isFile():
            file_paths.append(status.getPath().toString())
        else:
            children = fs.listStatus(status.getPath())
            pending += [
                child
                for child in children
                if not child.getPath().getName().startswith(_HIDDEN_PREFIXES)
            ]
    return sorted(file_paths)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    if not fs.rename(_to_hadoop_path(spark, source), hadoop_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def open_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Yield a lazy iterator over the lines of a UTF-8 file, decompressing it if needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    stream_reader = getattr(spark._jvm, "java.io.InputStreamReader")(
        codec.createInputStream(stream) if codec else stream, "UTF-8"
    )
    reader = getattr(spark._jvm, "java.io.BufferedReader")(stream_reader)
    try:
        yield (f"{line}\n" for line in iter(reader.readLine, None))
    finally:
        reader.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_path(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique path in ``parent`` and delete it recursively when the context exits."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
