"""Streaming jobs that track each order's latest review and join deliveries to review answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.times import parse_timestamp
from tillhouse.operators.duplicates import keep_latest, latest_row
from tillhouse.operators.joins import enrich
from tillhouse.plans import gold, silver
from tillhouse.plans.lake import Lake
from tillhouse.plans.views import DELIVERY_TIME
from tillhouse.runtime.workspace import staged
from tillhouse.schemas import REVIEW_TEXT_COLUMNS
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.replay import replay

ANSWER_WINDOW_HOURS = 168

_ORDER_REVIEW_KEY = ["order_id", "review_id"]
_ANSWER_KEY = ["order_id", "review_id", "review_score", "answered_at"]


class LatestReviews(StreamJob):
    """Maintain one row per reviewed order as reviews are edited, duplicated and reassigned.

    Streaming state tracks the latest version of each review. Assignments are indexed by both order
    and review, so that a batch looks up only the affected rows, and an order whose review is
    reassigned can fall back to its next most recent one.
    """

    name = "latest_reviews"
    inputs = ("raw_reviews",)
    output_mode = "update"

    def __init__(self, inbox: str, lake: Lake):
        super().__init__(inbox, lake)
        self._orders = lake.keyed_table(self.name, ["order_id"])
        self._filings = lake.keyed_table(f"{self.name}_filings", _ORDER_REVIEW_KEY)
        self._homes = lake.keyed_table(f"{self.name}_homes", ["review_id"])

    def changes(self) -> DataFrame:
        versions_df = silver.parse_review_versions(self.watch("raw_reviews")).drop(
            *REVIEW_TEXT_COLUMNS
        )
        return keep_latest(versions_df, ["review_id"], silver.REVIEW_VERSION_ORDER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the review-to-order index last so that a retried batch still sees prior assignments.
        if self._homes.exists():
            self._refile(batch_df, batch_id)
        else:
            self._orders.merge(_aggregate_reviews_by_order(batch_df), batch_id=batch_id)
            self._filings.merge(batch_df, batch_id=batch_id)
        self._homes.merge(batch_df.select(*_ORDER_REVIEW_KEY), batch_id=batch_id)

    def _refile(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self._homes.read(among=batch_df.select("review_id"))
        with staged(
            self.spark, previous_df.join(batch_df, _ORDER_REVIEW_KEY, "left_anti")
        ) as stale_assignments_df:
            previous_orders_df = stale_assignments_df.select("order_id").distinct()
            stored_reviews_df = self._filings.read(
                among=previous_orders_df.union(batch_df.select("order_id"))
            )
            reviews_df = stored_reviews_df.join(
                batch_df, "review_id", "left_anti"
            ).unionByName(batch_df)
            with staged(
                self.spark, _aggregate_reviews_by_order(reviews_df)
            ) as upserts_df:
                unreviewed_orders_df = previous_orders_df.join(
                    upserts_df, "order_id", "left_anti"
                )
                self._orders.merge(
                    upserts_df, deletes=unreviewed_orders_df, batch_id=batch_id
                )
            self._filings.merge(
                batch_df, deletes=stale_assignments_df, batch_id=batch_id
            )


class DeliveryReviews(StreamJob):
    """Join deliveries to reviews answered within seven days, regardless of arrival order.

    Spark's outer stream-stream join needs a watermark, which would drop late rows and delay the
    latest deliveries. Instead, the stream only deduplicates. Each batch is joined to the stored
    history of both sides around its time range, and a match replaces the order's unmatched row.
    """

    name = "delivery_reviews"
    inputs = ("raw_orders", "raw_reviews")

    def __init__(self, inbox: str, lake: Lake):
        super().__init__(inbox, lake)
        self._history = lake.table(f"{self.name}_history")
        self._pairs = lake.keyed_table(self.name, _ANSWER_KEY)

    def changes(self) -> DataFrame:
        deliveries_df = self.watch("raw_orders").select(
            "order_id", parse_timestamp(DELIVERY_TIME).alias("delivered_at")
        )
        answers_df = self.watch("raw_reviews").select(
            "order_id",
            "review_id",
            "review_score",
            parse_timestamp("review_answer_timestamp").alias("answered_at"),
        )
        events_df = deliveries_df.unionByName(answers_df, allowMissingColumns=True)
        return events_df.dropna(
            how="all", subset=["delivered_at", "answered_at"]
        ).dropDuplicates()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the history last so that a retried batch does not read its own rows as history.
        if self._history.exists():
            history_df = self._history.read().where(
                _build_time_range_predicate(batch_df)
            )
            joined_df = _join_deliveries_to_answers(batch_df, history_df).union(
                _join_deliveries_to_answers(history_df.unionByName(batch_df), batch_df)
            )
        else:
            joined_df = _join_deliveries_to_answers(batch_df, batch_df)
        with staged(self.spark, joined_df.select(*batch_df.columns)) as matches_df:
            matched_orders_df = matches_df.select("order_id").distinct()
            deliveries_df = batch_df.where("review_id IS NULL")
            upserts_df = matches_df.unionByName(
                deliveries_df.join(matched_orders_df, "order_id", "left_anti")
            )
            stale_unmatched_df = matched_orders_df.join(
                deliveries_df, "order_id", "left_anti"
            )
            self._pairs.merge(upserts_df, deletes=stale_unmatched_df, batch_id=batch_id)
        self._history.append(batch_df, batch_id)


def stream_latest_reviews(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the reviews as a stream and return the latest review for each order."""
    return replay(spark, data_dir, lake_dir, LatestReviews)


def stream_delivery_reviews(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay orders and reviews as two streams and return each delivery with its review answers."""
    return replay(spark, data_dir, lake_dir, DeliveryReviews)


def _aggregate_reviews_by_order(reviews_df: DataFrame) -> DataFrame:
    output_columns = ("review_id", "review_score", "has_comment")
    latest_review = latest_row(gold.REVIEW_ORDER, output_columns)
    return reviews_df.groupBy("order_id").agg(
        *(latest_review[name].alias(name) for name in output_columns),
        expr("count(*) AS review_count"),
    )


def _build_time_range_predicate(batch_df: DataFrame) -> str:
    """Build a timestamp predicate for Parquet pushdown, skipping history the batch cannot match."""
    event_time = "coalesce(delivered_at, answered_at)"
    window = f"INTERVAL {ANSWER_WINDOW_HOURS} HOURS"
    min_time, max_time = batch_df.selectExpr(
        f"string(min({event_time}))", f"string(max({event_time}))"
    ).first()
    if min_time is None:
        return "false"
    time_range = f"BETWEEN TIMESTAMP_NTZ '{min_time}' - {window} AND TIMESTAMP_NTZ '{max_time}' + {window}"
    return f"delivered_at {time_range} OR answered_at {time_range}"


def _join_deliveries_to_answers(
    delivery_source_df: DataFrame, answer_source_df: DataFrame
) -> DataFrame:
    deliveries_df = delivery_source_df.where("review_id IS NULL").select(
        "order_id", "delivered_at"
    )
    answers_df = answer_source_df.where("review_id IS NOT NULL").drop("delivered_at")
    return enrich(answers_df, deliveries_df, "order_id", how="inner").where(
        f"answered_at BETWEEN delivered_at AND delivered_at + INTERVAL {ANSWER_WINDOW_HOURS} HOURS"
    )
