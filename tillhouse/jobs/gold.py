"""Star schema jobs: build gold tables from stored silver tables and audit every join.

Each entry point first builds its silver dependencies from the exports in ``data_dir``. If the lake
already contains them, use :func:`run_modelling`.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.silver import store_silver
from tillhouse.operators.joins import join_audit
from tillhouse.plans import pings
from tillhouse.plans.gold import ENGLISH_CATEGORY
from tillhouse.plans.lake import Lake
from tillhouse.plans.layers import GOLD, get_grain_table, get_silver_dependencies
from tillhouse.runtime.literals import literal_frame
from tillhouse.runtime.session import map_concurrently, run_concurrently
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import Version


class RowCountError(RuntimeError):
    """Raised when a join changes the row count, indicating duplicate keys in a silver table."""


@dataclass(frozen=True)
class JoinSpec:
    """A join used to build a gold table, with ``key`` as the join key.

    ``witness`` is an optional match indicator: a gold column that is null if and only if the row
    is unmatched. When it is set, the audit does not need to repeat the join.
    """

    gold_table: str
    matched_table: str
    key: str
    witness: str | None = None


class JoinAudit(NamedTuple):
    """Input, output and unmatched row counts for one join."""

    gold_table: str
    matched_table: str
    rows_before: int
    rows_after: int
    unmatched_rows: int


_AUDIT_SCHEMA = (
    "gold_table string, matched_table string, "
    "rows_before bigint, rows_after bigint, unmatched_rows bigint"
)

# These joined columns have a fallback value, so any remaining nulls are worth reporting.
_NON_NULL_COLUMNS = (ENGLISH_CATEGORY,)

JOIN_SPECS = (
    JoinSpec(
        "dim_customers", "clean_geolocation", "customer_zip_code_prefix", pings.ZIP
    ),
    JoinSpec("dim_products", "clean_category_translation", "product_category_name"),
    JoinSpec("fact_orders", "clean_order_items", "order_id", "nums_items"),
    JoinSpec("fact_orders", "clean_payments", "order_id", "nums_payments"),
    JoinSpec("fact_orders", "clean_reviews", "order_id", "has_comment"),
    JoinSpec("fact_order_items", "clean_orders", "order_id", "customer_id"),
    JoinSpec(
        "fact_order_items", "clean_products", "product_id", "product_category_name"
    ),
    JoinSpec("fact_order_items", "clean_sellers", "seller_id"),
)


def store_gold(lake: Lake, names: Collection[str] = GOLD) -> None:
    """Rebuild gold tables concurrently and record their join audit metrics.

    No build starts unless all inputs are complete, and no table is committed unless all of them
    pass the row count check.
    """
    inputs = {name: lake.read(name) for name in get_silver_dependencies(names)}

    def stage_and_audit(name: str) -> Version:
        staged = lake.draft(name, GOLD[name].build(*map(inputs.get, GOLD[name].inputs)))
        metrics = _compute_audit_metrics(name, lake.table(name).read(staged), inputs)
        lake.record_figures(name, metrics)
        expected = metrics["rows_before"]
        actual = metrics["rows_after"]
        if expected != actual:
            raise RowCountError(
                f"{name} has {actual} rows, but {get_grain_table(name)} has {expected}"
            )
        return staged

    for name, staged in zip(
        names, map_concurrently(lake.spark, stage_and_audit, names), strict=True
    ):
        lake.table(name).commit(staged)


def build_lake(
    spark: SparkSession, data_dir: str, lake_dir: str | None, names: Collection[str]
) -> Lake:
    """Build the given silver and gold tables and their dependencies from raw exports."""
    lake = Lake(spark, lake_dir)
    store_silver(RawSource(spark, data_dir), lake, get_silver_dependencies(names))
    store_gold(lake, [name for name in names if name in GOLD])
    return lake


def read_join_audits(lake: Lake) -> list[JoinAudit]:
    """Return the join audits from the latest build of each gold table."""
    metrics_by_table = {name: lake.figures(name) for name in GOLD}
    return [
        JoinAudit(
            name,
            matched_table,
            metrics["rows_before"],
            metrics["rows_after"],
            unmatched,
        )
        for name, metrics in metrics_by_table.items()
        if metrics
        for matched_table, unmatched in metrics["unmatched"].items()
    ]


def run_modelling(lake: Lake, name: str) -> DataFrame:
    """Rebuild one gold table with :func:`store_gold` and return it."""
    store_gold(lake, [name])
    return lake.read(name)


def dim_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension, geocoded by zip code prefix."""
    return _build_from_exports(spark, data_dir, lake_dir, "dim_customers")


def dim_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the product dimension, with English category names."""
    return _build_from_exports(spark, data_dir, lake_dir, "dim_products")


def dim_sellers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the seller dimension."""
    return _build_from_exports(spark, data_dir, lake_dir, "dim_sellers")


def fact_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the order fact table, with item totals, payment totals and the latest review."""
    return _build_from_exports(spark, data_dir, lake_dir, "fact_orders")


def fact_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the order item fact table, joined to customer, category and seller."""
    return _build_from_exports(spark, data_dir, lake_dir, "fact_order_items")


def build_star_schema(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write all five gold tables, then write and return the audit of their eight joins."""
    lake = build_lake(spark, data_dir, lake_dir, GOLD)
    audit_df = literal_frame(spark, read_join_audits(lake), _AUDIT_SCHEMA)
    return lake.store_report("join_audit", audit_df)


def _build_from_exports(
    spark: SparkSession, data_dir: str, lake_dir: str | None, name: str
) -> DataFrame:
    return run_modelling(build_lake(spark, data_dir, lake_dir, GOLD[name].inputs), name)


def _compute_audit_metrics(
    name: str, gold_df: DataFrame, inputs: Mapping[str, DataFrame]
) -> dict:
    """Compute a gold table's audit metrics, counting its rows and nulls in a single scan."""
    specs = [spec for spec in JOIN_SPECS if spec.gold_table == name]
    monitored_columns = [
        column for column in gold_df.columns if column in _NON_NULL_COLUMNS
    ]
    audit_columns = [
        *monitored_columns,
        *(spec.witness for spec in specs if spec.witness),
    ]

    def count_unmatched(spec: JoinSpec) -> int:
        return (
            join_audit(gold_df, inputs[spec.matched_table], spec.key)
            .first()
            .unmatched_rows
        )

    rows_before, (rows_after, *counts), unmatched_by_spec = run_concurrently(
        gold_df.sparkSession,
        inputs[get_grain_table(name)].count,
        gold_df.selectExpr(
            "count(*)", *(f"count_if({c} IS NULL)" for c in audit_columns)
        ).first,
        lambda: {spec: count_unmatched(spec) for spec in specs if not spec.witness},
    )
    null_counts = dict(zip(audit_columns, counts, strict=True))
    unmatched = {
        s.matched_table: null_counts[s.witness] if s.witness else unmatched_by_spec[s]
        for s in specs
    }
    return {
        "rows_before": rows_before,
        "rows_after": rows_after,
        "unmatched": unmatched,
        "nulls": {column: null_counts[column] for column in monitored_columns},
    }
