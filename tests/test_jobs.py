"""Test job side effects: metrics, retries, quality gates and merges."""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from tests.support import assert_matches_sql, assert_rows, inject_failure, write_tables
from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.jobs import figures, gold, ingest, quarantine, silver
from tillhouse.jobs.refresh import (
    intake_report,
)
from tillhouse.plans.lake import Lake
from tillhouse.plans.layers import LAYERS, SILVER
from tillhouse.reports.revenue import monthly_revenue_trend, revenue_cube
from tillhouse.runtime.session import map_concurrently
from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import MissingTableError


class FlakySource:
    """Source wrapper that makes one table fail mid-write a given number of times."""

    def __init__(self, source: RawSource, name: str, n_failures: int):
        self._source = source
        self._name = name
        self._failures = n_failures

    def scan(self, name: str):
        df = self._source.scan(name)
        if name == self._name and self._failures:
            self._failures -= 1
            return inject_failure(df)
        return df


@pytest.fixture
def own_lake(spark, awkward_lake) -> Lake:
    """Return a copy of ``awkward_lake`` that a test can safely modify."""
    lake = Lake(spark)
    map_concurrently(
        spark, lambda name: lake.store(name, awkward_lake.read(name)), LAYERS
    )
    return lake


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_cleaning_records_source_profile_metrics(spark, tmp_path):
    payments = [("o1", 1, "not_defined", 0, Decimal(-1))] * 2 + [
        ("o1", 1, None, 2, Decimal(5))
    ]
    lake = Lake(spark)
    silver.clean_payments(
        spark, write_tables(tmp_path, raw_payments=payments), lake.folder
    )
    assert lake.figures("clean_payments") == {
        "rows": 3,
        "nulls": dict.fromkeys(TABLE_SCHEMAS["raw_payments"], 0) | {"payment_type": 1},
        "rows_written": 3,
        "repeated_rows": 1,
        "repeated_keys": {"surplus_rows": 2},
        "anomalies": {
            "rows": 3,
            "placeholder_type": 2,
            "negative_payment": 2,
            "zero_installments": 2,
        },
    }


def test_clean_customers_is_idempotent(awkward_lake):
    cleaned_df = awkward_lake.read("clean_customers")
    assert_rows(SILVER["clean_customers"].function(cleaned_df), cleaned_df.collect())


def test_gold_requires_all_silver_tables(spark, awkward_dir):
    lake = gold.build_lake(spark, awkward_dir, None, ["clean_sellers"])
    with pytest.raises(MissingTableError):
        gold.store_gold(lake)
    assert not lake.table("dim_sellers").exists()


def test_join_fanout_leaves_gold_tables_unchanged(own_lake):
    table_names = ["dim_sellers", "fact_order_items"]
    versions_before = [own_lake.table(name).version() for name in table_names]
    sellers_df = own_lake.read("clean_sellers")
    own_lake.store("clean_sellers", sellers_df.union(sellers_df))
    with pytest.raises(gold.RowCountError):
        gold.store_gold(own_lake, table_names)
    assert [own_lake.table(name).version() for name in table_names] == versions_before
    metrics = own_lake.figures("fact_order_items")
    assert metrics["rows_after"] > metrics["rows_before"]


@pytest.mark.parametrize(
    "file", ["raw_order_items.csv/a.csv", "source=order_items/1.csv"]
)
def test_records_with_shifted_columns_are_quarantined_once(
    spark, own_lake, tmp_path, file
):
    header = ",".join(reversed(TABLE_SCHEMAS["raw_order_items"]))
    (tmp_path / file).parent.mkdir()
    (tmp_path / file).write_text(
        f'{header}\n3,12,50,,s,p,1,o\n3,"12,50",,s,p,1,o\n3,7,,s,p,2,o\n'
    )
    for _ in range(2):
        silver.store_silver(
            RawSource(spark, str(tmp_path)), own_lake, ["clean_order_items"]
        )
    report_df = intake_report(spark, own_lake.folder).where("refused_records > 0")
    assert_rows(report_df, [("clean_order_items", 2, 1, Decimal("7.00"))])
    [(path, *rejection_details)] = own_lake.read(
        "clean_order_items_quarantine"
    ).collect()
    assert path.endswith(file) and rejection_details == ["overlong", "3,12,50,,s,p,1,o"]


def test_revenue_cube_is_idempotent_and_visible_across_sessions(
    spark, awkward_lake, tmp_path
):
    for _ in range(2):
        cube_df = revenue_cube(spark, awkward_lake.folder, str(tmp_path))
    assert_rows(spark.newSession().sql("SELECT * FROM revenue_cube"), cube_df.collect())


def test_rejected_records_are_quarantined_with_file_and_reason(spark, tmp_path):
    csv_text = '\ufeffprice,order_id\n1.5,good\n"12,50",comma\n1,long,extra\nNA\n'
    lake = Lake(spark)
    data_dir = write_tables(tmp_path, csv_drops=[(7, "order_items", csv_text)])
    summary_df = ingest.ingest_order_items(spark, data_dir, lake.folder)
    assert_rows(summary_df, [(7, 4, 1, 1, 2, Decimal("1.50"))])
    assert_rows(
        lake.read("dropped_order_items_quarantine"),
        [(7, 2, "mistyped", '"12,50",comma'), (7, 3, "overlong", "1,long,extra")],
    )
    assert_rows(
        lake.read("dropped_order_items").select("order_id"), [("good",), (None,)]
    )


def test_union_of_valid_and_quarantined_items_equals_input(spark, awkward_dir):
    lake = Lake(spark)
    quarantined_df = quarantine.quarantine_order_items(spark, awkward_dir, lake.folder)
    combined_df = lake.read("sound_order_items").union(quarantined_df.drop("reasons"))
    assert_matches_sql(combined_df, awkward_dir, equivalent_sql("clean_order_items"))
