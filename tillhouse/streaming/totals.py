"""Small tables of running totals: revenue per category and order activity per hour."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.aggregates import sum_money
from tillhouse.functions.text import normalize_label
from tillhouse.functions.times import truncate_to_hour
from tillhouse.plans.lake import Catalog, Lake
from tillhouse.plans.views import get_product_categories
from tillhouse.runtime.session import run_concurrently
from tillhouse.runtime.workspace import materialize
from tillhouse.sources.tables import StoredTable
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.replay import replay

LATE_AFTER_HOURS = 24


def add_to_totals(
    table: StoredTable, measures_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's measures (all non-key columns) to the stored running totals."""
    sum_exprs = [
        expr(f"CAST(sum({name}) AS {data_type}) AS {name}")
        for name, data_type in measures_df.dtypes
        if name not in keys
    ]
    if table.exists():
        measures_df = table.read().unionByName(measures_df)
    table.replace(measures_df.groupBy(*keys).agg(*sum_exprs), batch_id=batch_id)


class CategoryRevenue(StreamJob):
    """Aggregate order lines by category, using ``categories`` or the lake's product dimension."""

    name = "live_category_revenue"
    inputs = ("raw_order_items",)

    def __init__(self, inbox: str, lake: Lake, categories: DataFrame | None = None):
        super().__init__(inbox, lake)
        if categories is None:
            categories = get_product_categories(Catalog(self.spark, lake.folder))
        self._categories = categories

    def changes(self) -> DataFrame:
        return self.watch("raw_order_items").select("product_id", "price")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        product_totals_df = batch_df.groupBy("product_id").agg(
            expr("count(*) AS line_count"),
            sum_money("price").alias("revenue"),
            expr("count_if(price IS NULL OR price <= 0) AS bad_price_lines"),
        )
        measures_df = product_totals_df.join(
            self._categories, "product_id", "left"
        ).drop("product_id")
        add_to_totals(self.lake.table(self.name), measures_df, ["category"], batch_id)


class HourlyOrderActivity(StreamJob):
    """Count distinct updates per hour and status, and store late updates in a side table.

    Lateness is determined from each update's own timestamps rather than a watermark, so that the
    counts do not depend on micro-batch boundaries.
    """

    name = "hourly_order_activity"
    inputs = ("order_updates",)

    def changes(self) -> DataFrame:
        is_late = expr(f"logged_at > changed_at + INTERVAL {LATE_AFTER_HOURS} HOURS")
        return (
            self.watch("order_updates")
            .dropDuplicates(["update_id"])
            .withColumn("late", is_late)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_totals, late_updates = map(
            self.lake.table, (self.name, "late_order_updates")
        )
        measures_df = batch_df.select(
            truncate_to_hour("changed_at").alias("hour_start"),
            normalize_label("order_status").alias("order_status"),
            expr("bigint(NOT late) AS on_time_updates"),
            expr("bigint(late) AS late_updates"),
        )
        run_concurrently(
            self.spark,
            lambda: add_to_totals(
                hourly_totals, measures_df, ["hour_start", "order_status"], batch_id
            ),
            lambda: late_updates.append(batch_df.where("late").drop("late"), batch_id),
        )


def stream_category_revenue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the order lines as a stream and return revenue and bad price counts per category."""
    categories = materialize(get_product_categories(Catalog(spark, data_dir)))
    return replay(
        spark, data_dir, lake_dir, partial(CategoryRevenue, categories=categories)
    )


def stream_hourly_order_activity(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the update feed as a stream and return on-time and late update counts per hour."""
    return replay(spark, data_dir, lake_dir, HourlyOrderActivity)
