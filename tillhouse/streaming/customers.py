"""Streaming ingestion of customer CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import zero_pad
from tillhouse.jobs.ingest import accepted_records, classify_records, rejected_records
from tillhouse.plans.lake import Lake
from tillhouse.runtime.session import run_concurrently
from tillhouse.runtime.workspace import make_scratch_folder
from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.sources import drops
from tillhouse.sources.raw import RawSource
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.replay import run_waves, assign_wave


class CustomerFiles(StreamJob):
    """Append valid records from each new file to ``live_customers`` and quarantine the rest."""

    name = "live_customers"
    inputs = ("source=customers",)

    def changes(self) -> DataFrame:
        files_df = drops.read_files(self.reader(), f"{self.inbox}/{self.inputs[0]}")
        classified_df = classify_records(files_df, TABLE_SCHEMAS["raw_customers"])
        return classified_df.withColumn(
            "customer_zip_code_prefix", zero_pad("customer_zip_code_prefix")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        customers, quarantine = map(
            self.lake.table, (self.name, f"{self.name}_quarantine")
        )
        run_concurrently(
            self.spark,
            lambda: customers.append(accepted_records(batch_df), batch_id),
            lambda: quarantine.append(rejected_records(batch_df), batch_id),
        )


def stream_customer_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the customer files in ``csv_drops`` in waves, ingesting each file exactly once."""
    files_df = (
        RawSource(spark, data_dir).read("csv_drops").where("source_name = 'customers'")
    )
    job = CustomerFiles(make_scratch_folder(spark), Lake(spark, lake_dir))

    def deliver_wave(wave: int) -> None:
        drops.land_files(files_df.where(assign_wave("file_id") == wave), job.inbox)

    return run_waves(job, deliver_wave)
