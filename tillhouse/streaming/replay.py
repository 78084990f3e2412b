"""Backfill a streaming job by replaying historical data in successive groups of files (waves).

The job stops after each wave and restarts from its checkpoint for the next, so backfills use the
same code and have the same guarantees as live ingestion.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from tillhouse.plans.lake import Lake
from tillhouse.runtime import files
from tillhouse.runtime.session import map_concurrently
from tillhouse.runtime.workspace import make_scratch_folder
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import MissingTableError
from tillhouse.streaming.job import StreamJob

NUM_WAVES = 3


def assign_wave(*columns: str) -> Column:
    """Assign each row a zero-based wave number by hashing ``columns``."""
    return pmod(xxhash64(*columns), NUM_WAVES)


def replay(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    job_factory: Callable[[str, Lake], StreamJob],
) -> DataFrame:
    """Replay a job's input tables from ``data_dir`` as a stream and return its result."""
    source = RawSource(spark, data_dir)
    staging_dir = make_scratch_folder(spark)
    job = job_factory(make_scratch_folder(spark), Lake(spark, lake_dir))

    def stage_input(name: str) -> None:
        input_df = source.read(name)
        waves_df = input_df.withColumn("wave", assign_wave(*input_df.columns))
        waves_df.write.partitionBy("wave").parquet(f"{staging_dir}/{name}")
        files.make_folder(spark, f"{job.inbox}/{name}")

    def deliver_wave(wave: int) -> None:
        for name in job.inputs:
            if files.exists(spark, staged_path := f"{staging_dir}/{name}/wave={wave}"):
                files.move(spark, staged_path, f"{job.inbox}/{name}/wave-{wave}")

    map_concurrently(spark, stage_input, job.inputs)
    return run_waves(job, deliver_wave)


def run_waves(job: StreamJob, deliver_wave: Callable[[int], None]) -> DataFrame:
    """Deliver each wave to a new job's inbox and process it, then return the job's result."""
    if files.exists(job.spark, job.checkpoint):
        raise FileExistsError(
            f"{job.name} has run in this lake; a replay would repeat input"
        )
    for wave in range(NUM_WAVES):
        deliver_wave(wave)
        job.catch_up()
    try:
        return job.result()
    except MissingTableError:
        # The input was empty, so no batch ran to create the tables.
        job.create_tables()
        return job.result()
