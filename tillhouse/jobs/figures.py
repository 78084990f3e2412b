"""Metrics tables for the cleaning and modelling jobs, per run and across runs."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag

from tillhouse.jobs.gold import read_join_audits
from tillhouse.jobs.silver import run_cleaning
from tillhouse.plans.lake import Lake
from tillhouse.plans.layers import SILVER
from tillhouse.runtime.literals import literal_frame
from tillhouse.runtime.session import map_concurrently
from tillhouse.sources.raw import RawSource

REFRESH_METRICS_TABLE = "refresh_figures"

_JOIN_METRICS = ("rows_before", "rows_after", "unmatched_rows")

# (table name, metric name, column or joined table being measured, metric value)
MetricRow = tuple[str, str, str | None, int]


def cleaning_figures(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the nine cleaning jobs and return their row, null, duplicate and anomaly counts."""
    source = RawSource(spark, data_dir)
    lake = Lake(spark, lake_dir)
    map_concurrently(spark, lambda name: run_cleaning(source, lake, name), SILVER)
    schema = "table_name string, figure string, column_name string, figure_value bigint"
    metrics_df = literal_frame(spark, _iter_silver_metrics(lake), schema)
    return lake.store_report("cleaning_figures", metrics_df)


def record_refresh(lake: Lake) -> None:
    """Append the latest silver and gold metrics to the lake's audit trail as a new run."""
    audit_table = lake.table(REFRESH_METRICS_TABLE)
    run_no = audit_table.version().batch_id + 1 if audit_table.exists() else 1
    join_metrics = (
        (audit.gold_table, metric, audit.matched_table, getattr(audit, metric))
        for audit in read_join_audits(lake)
        for metric in _JOIN_METRICS
    )
    rows = [
        (run_no, *metric) for metric in [*_iter_silver_metrics(lake), *join_metrics]
    ]
    schema = "run_no int, table_name string, figure string, subject string, figure_value bigint"
    audit_table.append(
        literal_frame(lake.spark, rows, schema).coalesce(1), batch_id=run_no
    )


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of every lake refresh, with the change since the previous refresh."""
    window = Window.partitionBy("table_name", "figure", "subject").orderBy("run_no")
    change = col("figure_value") - lag("figure_value").over(window)
    return (
        Lake(spark, data_dir)
        .read(REFRESH_METRICS_TABLE)
        .withColumn("value_change", change)
    )


def _iter_silver_metrics(lake: Lake) -> Iterator[MetricRow]:
    for name in SILVER:
        metrics = lake.figures(name)
        yield name, "rows_read", None, metrics["rows"]
        yield name, "rows_written", None, metrics["rows_written"]
        yield name, "repeated_rows", None, metrics["repeated_rows"]
        for column, count in metrics["nulls"].items():
            yield name, "nulls", column, count
        for column, count in metrics.get("distinct", {}).items():
            yield name, "distinct_values", column, count
        if duplicate_stats := metrics.get("repeated_keys") or metrics.get(
            "repeated_keys_left"
        ):
            yield name, "repeated_keys", None, duplicate_stats["surplus_rows"]
        for anomaly, count in metrics.get("anomalies", {}).items():
            if anomaly != "rows":
                yield name, anomaly, None, count
