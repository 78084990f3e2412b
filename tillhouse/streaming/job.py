"""Base class for streaming jobs, covering file sources, checkpoints and restarts."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillhouse.plans.lake import Lake
from tillhouse.runtime import files
from tillhouse.runtime.session import session_with_defaults
from tillhouse.runtime.workspace import staged
from tillhouse.schemas import TABLE_SCHEMAS, to_ddl

# Jobs never drop late rows, so state is unbounded and must be stored on disk, not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark's defaults create far too many tasks per batch, and AQE cannot coalesce them.
_PARALLELISM_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


class StreamJob(ABC):
    """A streaming job that reads from ``inbox/INPUT`` folders and writes to lake tables.

    After a failure, Spark retries the unfinished micro-batch with the same ID. Tables skip batches
    they have already committed, so every input row is applied exactly once.
    """

    name: str
    inputs: tuple[str, ...]
    output_mode = "append"

    # Split a backlog into multiple batches so that a failure reprocesses at most one of them.
    max_bytes_per_batch = 2**36

    def __init__(self, inbox: str, lake: Lake):
        self.spark = lake.spark
        self.inbox = inbox
        self.lake = lake
        self.checkpoint = f"{lake.folder}/streams/{self.name}"
        parallelism_settings = dict.fromkeys(
            _PARALLELISM_CONFIG_KEYS, str(self.spark.sparkContext.defaultParallelism)
        )
        self._streams = session_with_defaults(
            self.spark, STATE_STORE_SETTINGS | parallelism_settings
        )

    @abstractmethod
    def changes(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def result(self) -> DataFrame:
        """Read the job's main output table, which is named after the job."""
        return self.lake.read(self.name)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or ``availableNow`` if unset."""
        # Without the checkpoint, batch IDs would restart at 0 and be skipped as already committed.
        if self.lake.table(self.name).exists() and not files.exists(
            self.spark, self.checkpoint
        ):
            raise FileNotFoundError(
                f"{self.name} exists, but not its state in {self.checkpoint}"
            )
        for name in self.inputs:
            files.make_folder(self.spark, f"{self.inbox}/{name}")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start().awaitTermination()

    def create_tables(self) -> None:
        """Create empty output tables, unless a batch has already created them."""
        self.apply(self.spark.read.schema(self.changes().schema).parquet(), batch_id=-1)

    def watch(self, name: str) -> DataFrame:
        """Read an input's Parquet files as a stream, using its declared schema."""
        reader = self.reader().schema(to_ddl(TABLE_SCHEMAS[name]))
        return reader.parquet(f"{self.inbox}/{name}", recursiveFileLookup=True)

    def reader(self) -> DataStreamReader:
        """Return a file stream reader configured with this job's settings."""
        return self._streams.readStream.option(
            "maxBytesPerTrigger", self.max_bytes_per_batch
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging updates the state store exactly once, even if every table skips the batch. It also
        # moves the batch out of the streaming session, where AQE is disabled.
        with staged(self.spark, batch_df) as staged_df:
            self.apply(staged_df, batch_id)
