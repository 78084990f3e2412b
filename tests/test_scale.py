"""Test that large-input code paths return the same results and distribute work across tasks."""

import math
import random
import statistics
from itertools import accumulate
from unittest.mock import create_autospec

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from tests.support import assert_rows, collect_column
from tillhouse.operators import ordering, skew
from tillhouse.operators.duplicates import flag_repeated
from tillhouse.operators.joins import DistinctCount, attach_rollup
from tillhouse.operators.sampling import stratified_sample
from tillhouse.plans.lake import Catalog
from tillhouse.plans.layers import GOLD
from tillhouse.reports import revenue

pytestmark = pytest.mark.usefixtures("as_if_huge")

ROWS = 60_000


@pytest.fixture(params=["0L", "CAST(NULL AS bigint)"])
def skewed(spark, request):
    return spark.range(ROWS, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {request.param}, id) AS key"
    )


def max_partition_fraction(df) -> float:
    sizes = collect_column(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_aware_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(ROWS).selectExpr("id AS key", "id AS value")
    assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(skew.skew_aware_join(skewed, lookup_df, ["key"], "left"))
        < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_when_key_types_differ(spark, skewed, how):
    lookup_df = spark.range(0, ROWS, 2).selectExpr("int(id) AS key", "id AS value")
    checksum = ("count(*)", "sum(decimal(hash(*)))")
    salted_df = skew.skew_aware_join(skewed, lookup_df, ["key"], how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert (
        salted_df.selectExpr(*checksum).first()
        == unsalted_df.selectExpr(*checksum).first()
    )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert skew.find_hot_keys(spark.range(ROWS), ["id"]) == []


def test_salted_join_rejects_outer_join_that_would_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(spark.range(1), spark.range(1), ["id"], "full", [])


def test_flag_repeated_handles_hot_key(skewed):
    assert (
        flag_repeated(skewed, ["key"], "repeated").where("repeated").count()
        == ROWS // 3
    )


@pytest.mark.parametrize(("length", "kept"), [(3, []), (4, [10]), (6, [10, 20, 30])])
def test_edges_are_trimmed_by_position(spark, length, kept):
    assert (
        collect_column(ordering.trim_edges(spark.range(0, 10 * length, 10), "id"), "id")
        == kept
    )


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(spark):
    strata = "CASE WHEN id < 1 THEN 'one' WHEN id < 21 THEN 'twenty' WHEN id < 42 THEN 'more' END"
    df = spark.range(5_042).selectExpr("id", f"{strata} AS stratum")
    sample_df = stratified_sample(df, "stratum", "id", one_in=20)
    assert_rows(
        sample_df.groupBy("stratum", "stratum_size", "weight").agg(
            count_distinct("id")
        ),
        [
            ("one", 1, 1.0, 1),
            ("twenty", 20, 20.0, 1),
            ("more", 21, 10.5, 2),
            (None, 5000, 20.0, 250),
        ],
    )
    repartitioned_df = stratified_sample(
        df.repartition(3), "stratum", "id", one_in=20, slice_bits=5
    )
    assert_rows(repartitioned_df, sample_df.collect())
    reseeded_df = stratified_sample(df, "stratum", "id", one_in=20, seed=1)
    assert (
        len(
            set(collect_column(reseeded_df, "id"))
            & set(collect_column(sample_df, "id"))
        )
        < 40
    )


def test_fact_orders_shuffles_each_input_once(spark, sample_dir):
    plan = get_physical_plan(Catalog(spark, sample_dir).read("fact_orders"))
    assert "Expand" not in plan and plan.count("hashpartitioning(order_id") == 4


def test_rollup_distinct_counts_are_correct_for_hot_key(spark):
    child_df = spark.range(ROWS).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id % 100 AS value"
    )
    assert len(skew.find_hot_keys(child_df, ["key"])) == 1
    parent_df = spark.range(4).toDF("key")
    counts_df = attach_rollup(parent_df, child_df, "key", {"n": DistinctCount("value")})
    assert_rows(counts_df, [(0, 100), (1, 1), (2, 1), (3, None)])


def test_fact_order_items_samples_three_join_keys_in_one_pass(
    spark, sample_dir, monkeypatch
):
    inputs = list(map(Catalog(spark, sample_dir).read, GOLD["fact_order_items"].inputs))
    sample_spy = create_autospec(
        type(inputs[0]).sample, side_effect=type(inputs[0]).sample
    )
    monkeypatch.setattr(type(inputs[0]), "sample", sample_spy)
    GOLD["fact_order_items"].function(*inputs)
    assert sample_spy.call_count == 1


def test_country_bounds_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(Catalog(spark, sample_dir).read("clean_geolocation"))
    assert "PushedFilters: [IsNotNull(geolocation_lat)" in plan


def test_reports_prune_unused_tables_and_columns(spark, sample_dir):
    trend_plan = get_physical_plan(revenue.monthly_revenue_trend(spark, sample_dir))
    assert not any(
        name in trend_plan for name in ("raw_payments", "raw_reviews", "freight_value")
    )
    categories_plan = get_physical_plan(
        revenue.top_categories_by_revenue(spark, sample_dir)
    )
    assert not any(
        name in categories_plan for name in ("raw_orders", "raw_sellers", "order_id")
    )
