"""Apply the order change feed, which contains late, duplicate and out-of-order rows."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.aggregates import sum_money
from tillhouse.functions.ids import pack_ids, unpack_ids
from tillhouse.functions.predicates import isin_null_safe
from tillhouse.functions.times import truncate_to_month
from tillhouse.jobs.gold import store_gold
from tillhouse.jobs.silver import store_silver
from tillhouse.operators.duplicates import keep_latest
from tillhouse.operators.skew import skew_aware_join
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans import gold, silver
from tillhouse.plans.lake import MONTH_PARTITION_COLUMN, Lake
from tillhouse.plans.layers import GOLD, get_silver_dependencies
from tillhouse.plans.views import PURCHASE_TIME
from tillhouse.runtime.workspace import staged
from tillhouse.schemas import SALE_ID_COLUMNS
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import METADATA_PREFIX, drop_metadata_columns

_UPDATE_ID = f"{METADATA_PREFIX}update_id"
_CHANGED_AT = f"{METADATA_PREFIX}changed_at"


class CurrentOrders:
    """A lake's ``clean_orders`` table, kept up to date by upserting batches of updates.

    Any update supersedes an exported row. A full refresh resets the table from its own export.
    """

    def __init__(self, lake: Lake):
        self._table = lake.keyed_table("clean_orders", ["order_id"])

    def merge(self, updates_df: DataFrame) -> None:
        """Atomically upsert orders, skipping updates that are not newer than the stored version.

        Merging is therefore idempotent, and batches can be applied in any order.
        """
        version = f"({_CHANGED_AT}, {_UPDATE_ID})"
        stored_versions_df = (
            self._versioned()
            .where(f"{_UPDATE_ID} IS NOT NULL")
            .selectExpr("order_id AS stored_id", f"{version} AS stored_version")
        )
        is_superseded = expr(f"order_id = stored_id AND {version} <= stored_version")
        newer_df = get_latest_updates(updates_df).join(
            stored_versions_df, is_superseded, "left_anti"
        )
        with staged(updates_df.sparkSession, newer_df) as staged_df:
            self._table.merge(staged_df)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return all orders, or those with ids in ``among``, with a nullable ``last_update_id``."""
        orders_df = self._versioned(among).withColumn("last_update_id", col(_UPDATE_ID))
        return drop_metadata_columns(orders_df)

    def _versioned(self, among: DataFrame | None = None) -> DataFrame:
        orders_df = self._table.read(among)
        if _UPDATE_ID in orders_df.columns:
            return orders_df
        null_version_exprs = (
            f"bigint(NULL) AS {_UPDATE_ID}",
            f"CAST(NULL AS timestamp_ntz) AS {_CHANGED_AT}",
        )
        return orders_df.selectExpr("*", *null_version_exprs)


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each order as a silver row, with its update id and timestamp."""
    latest_df = keep_latest(
        updates_df.drop("logged_at"), ["order_id"], ["changed_at", "update_id"]
    )
    return silver.clean_orders(latest_df).selectExpr(
        "* EXCEPT (update_id, changed_at)",
        f"update_id AS {_UPDATE_ID}",
        f"changed_at AS {_CHANGED_AT}",
    )


def apply_updates(lake: Lake, updates_df: DataFrame) -> list[date | None]:
    """Upsert a batch into the silver orders and propagate the changes to existing fact tables.

    Returns the purchase months that were rewritten. After a failure, apply the batch again.
    """
    orders = CurrentOrders(lake)
    orders.merge(updates_df)
    has_orders, has_items = (
        lake.table(n).exists() for n in ("fact_orders", "fact_order_items")
    )
    if not (has_orders or has_items):
        return []
    batch_orders_df = orders.read(among=updates_df.select("order_id")).drop(
        "last_update_id"
    )
    with staged(lake.spark, batch_orders_df) as changed_df:
        if has_items and _has_customer_changes(lake, changed_df):
            store_gold(lake, ["fact_order_items"])
        return _rewrite_months(lake, changed_df) if has_orders else []


def upsert_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to a lake in monthly batches and return its silver orders.

    If the lake has no orders table yet, it is built from the raw export first.
    """
    source = RawSource(spark, data_dir)
    lake = _ensure_tables(source, lake_dir, ["clean_orders"])
    updates_df = source.read("order_updates")
    # Literal bounds on logged_at are pushed down, so a batch scans little more than its own rows.
    month_bounds_df = updates_df.groupBy(truncate_to_month("logged_at")).agg(
        F.min("logged_at"), F.max("logged_at")
    )
    for _, start_ts, end_ts in sorted(month_bounds_df.collect()):
        month_filter = (
            f"logged_at BETWEEN TIMESTAMP_NTZ '{start_ts}' AND TIMESTAMP_NTZ '{end_ts}'"
        )
        apply_updates(lake, updates_df.where(month_filter))
    return CurrentOrders(lake).read()


def incremental_fact_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply the full change feed to a lake and compare ``fact_orders`` before and after, by month.

    If the lake has no ``fact_orders`` table yet, it is built from the raw exports first.
    """
    source = RawSource(spark, data_dir)
    lake = _ensure_tables(source, lake_dir, ["fact_orders"])
    table = lake.table("fact_orders")
    before_df = table.read()
    rewritten_months = apply_updates(lake, source.read("order_updates"))
    return (
        union_with_label({"before": before_df, "after": table.read()}, "state")
        .groupBy(col(MONTH_PARTITION_COLUMN).alias("purchase_month"))
        .agg(
            expr("count_if(state = 'before') AS orders_before"),
            expr("count_if(state = 'after') AS orders_after"),
            sum_money(expr("if(state = 'after', total_price, NULL)")).alias(
                "revenue_after"
            ),
        )
        .withColumn("rewritten", isin_null_safe("purchase_month", rewritten_months))
    )


def _ensure_tables(
    source: RawSource, lake_dir: str | None, table_names: Collection[str]
) -> Lake:
    """Build any of the given tables and their dependencies that are missing; return the lake."""
    lake = Lake(source.spark, lake_dir)
    missing = {
        name
        for name in [*get_silver_dependencies(table_names), *table_names]
        if not lake.table(name).exists()
    }
    store_silver(source, lake, missing - GOLD.keys())
    store_gold(lake, missing & GOLD.keys())
    return lake


def _rewrite_months(lake: Lake, changed_df: DataFrame) -> list[date | None]:
    """Overwrite the old and new month partitions of each changed order in ``fact_orders``."""
    table = lake.table("fact_orders")
    existing_df = pack_ids(table.read(), SALE_ID_COLUMNS)
    changed_df = pack_ids(changed_df, SALE_ID_COLUMNS)
    changed_ids_df = changed_df.select("order_id")
    old_months_df = existing_df.join(changed_ids_df, "order_id", "left_semi").select(
        MONTH_PARTITION_COLUMN
    )
    affected_months_df = old_months_df.union(
        changed_df.select(truncate_to_month(PURCHASE_TIME))
    ).distinct()
    months = [row[MONTH_PARTITION_COLUMN] for row in affected_months_df.collect()]

    child_dfs = (
        skew_aware_join(
            pack_ids(lake.read(name), SALE_ID_COLUMNS),
            changed_ids_df,
            ["order_id"],
            "left_semi",
        )
        for name in GOLD["fact_orders"].inputs[1:]
    )
    rebuilt_df = gold.fact_orders(changed_df, *child_dfs).withColumn(
        MONTH_PARTITION_COLUMN, truncate_to_month(PURCHASE_TIME)
    )
    unchanged_df = existing_df.where(
        isin_null_safe(MONTH_PARTITION_COLUMN, months)
    ).join(changed_ids_df, "order_id", "left_anti")
    table.replace_partitions(
        unpack_ids(unchanged_df.unionByName(rebuilt_df), SALE_ID_COLUMNS), months
    )
    return months


def _has_customer_changes(lake: Lake, changed_df: DataFrame) -> bool:
    """Return whether any changed order has a stale ``customer_id`` in ``fact_order_items``.

    That is the only attribute the table takes from orders, so most updates do not affect it.
    """
    items_df = pack_ids(lake.read("fact_order_items"), SALE_ID_COLUMNS).select(
        "order_id", "customer_id"
    )
    orders_df = pack_ids(changed_df, SALE_ID_COLUMNS).selectExpr(
        "order_id", "customer_id AS current_id"
    )
    stale_df = skew_aware_join(items_df, orders_df, ["order_id"]).where(
        "NOT customer_id <=> current_id"
    )
    return not stale_df.isEmpty()
