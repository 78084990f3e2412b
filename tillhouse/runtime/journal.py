"""A durable, append-only log of small records."""

import json

from pyspark.sql import SparkSession

from tillhouse.runtime import files


class CommitLog:
    """A single-writer log of JSON records stored in a folder and numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._seen = 0

    def append(self, record: dict) -> None:
        """Append a record atomically."""
        files.create_file_atomically(
            self._spark, self._path(self._count() + 1), json.dumps(record).encode()
        )

    def latest(self) -> dict | None:
        """Return the latest record, or ``None`` if the log is empty."""
        count = self._count()
        return self._record(count) if count else None

    def records(self) -> list[dict]:
        """Return all records, oldest first."""
        return [self._record(seq_num) for seq_num in range(1, self._count() + 1)]

    def _count(self) -> int:
        # Streams append a record per batch, so use exponential search rather than list the folder.
        step = 1
        while step:
            if files.exists(self._spark, self._path(self._seen + step)):
                self._seen += step
                step *= 2
            else:
                step //= 2
        return self._seen

    def _record(self, seq_num: int) -> dict:
        return json.loads(files.read_text(self._spark, self._path(seq_num)))

    def _path(self, seq_num: int) -> str:
        return f"{self._folder}/{seq_num:08d}.json"
