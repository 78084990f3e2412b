"""Alerts for approved orders that miss the shipping SLA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tillhouse.functions.text import normalize_label
from tillhouse.runtime.workspace import staged
from tillhouse.schemas import TIMESTAMP_TYPE
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.replay import replay

SHIPPING_SLA_HOURS = 72
RESOLVING_STATUSES = ("shipped", "delivered", "canceled")


class OverdueOrders(StreamJob):
    """Maintain ``overdue_orders``: alert on missed deadlines and retract alerts on late data.

    The clock is the maximum event time seen in the feed. Orders that are not yet due are kept on a
    watch list so that they become overdue even without further updates. Each batch writes only
    the orders it contains and those whose deadline has just passed.
    """

    name = "overdue_orders"
    inputs = ("order_updates",)
    output_mode = "update"

    def changes(self) -> DataFrame:
        status = col("status")
        changed_at = col("changed_at")
        return (
            self.watch("order_updates")
            .withColumn("status", normalize_label("order_status"))
            .groupBy("order_id")
            .agg(
                F.min(when(status == "approved", changed_at)).alias("approved_at"),
                F.min(when(status.isin(*RESOLVING_STATUSES), changed_at)).alias(
                    "resolved_at"
                ),
                F.max(changed_at).alias("now"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        clock = self.lake.table(f"{self.name}_clock")
        alerts = self.lake.keyed_table(self.name, ["order_id"])
        watch_list = self.lake.keyed_table(f"{self.name}_watch_list", ["order_id"])
        event_times_df = (
            clock.read().union(batch_df.select("now")) if clock.exists() else batch_df
        )
        clock.replace(event_times_df.selectExpr("max(now) AS now"), batch_id=batch_id)
        max_event_time = lit(clock.read().selectExpr("string(now)").first()[0]).cast(
            TIMESTAMP_TYPE
        )
        is_past_deadline = col("deadline") < max_event_time

        changed_df = batch_df.selectExpr(
            "order_id",
            "approved_at",
            f"approved_at + INTERVAL {SHIPPING_SLA_HOURS} HOURS AS deadline",
            "resolved_at",
        ).where("deadline IS NOT NULL")
        if watch_list.exists():
            timed_out_df = (
                watch_list.read()
                .where(is_past_deadline)
                .join(batch_df, "order_id", "left_anti")
            )
            changed_df = changed_df.unionByName(timed_out_df)
        is_at_risk = expr("resolved_at IS NULL OR resolved_at > deadline")
        # Write the watch list last so that a retried batch still finds the timed-out orders on it.
        targets = (alerts, is_at_risk & is_past_deadline), (
            watch_list,
            is_at_risk & ~is_past_deadline,
        )
        with staged(self.spark, changed_df) as orders_df:
            for table, predicate in targets:
                table.merge(
                    orders_df.where(predicate), orders_df.where(~predicate), batch_id
                )


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the update feed as a stream and return the orders not shipped within 72 hours."""
    return replay(spark, data_dir, lake_dir, OverdueOrders)
