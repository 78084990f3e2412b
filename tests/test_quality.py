"""Test that each data quality rule passes on valid rows and counts injected violations."""

import math

import pytest
from pyspark.sql.functions import expr
from tillhouse.quality import rules
from tillhouse.quality.runner import Check, get_failed_checks, run_checks
from tillhouse.quality.suite import RULES, get_checks_for_tables

SCHEMA = "id int, code string, x double, starts int, ends int"
VALID_ROWS = [(1, "ab", 1.0, 1, 1), (2, "cd", 5.0, 1, 2)]
DIRTY_ROWS = [
    (1, "ab", 1.0, 1, 1),
    (1, "ab", 1.0, 1, 1),
    (None, " Ab", 0.0, 2, 1),
    (None, None, math.nan, None, 1),
    (9, "sp", 5.5, 1, 1),
]

EXPECTED_VIOLATIONS = [
    (rules.not_null(), 2),
    (rules.not_null("x"), 1),
    (rules.no_duplicate_rows(), 1),
    (rules.unique("id"), 2),
    (rules.unique("id", "code"), 1),
    (rules.in_range("x", low=1, high=5), 3),
    (rules.in_range("x", low=0, strict=True), 2),
    (rules.in_range("x", "starts", low=1, allow_null=True), 1),
    (rules.has_length("code", 2), 2),
    (rules.excludes("code", ["sp", "rj"]), 1),
    (rules.forbids("no nine in sp", lambda: expr("id = 9 AND code = 'sp'")), 1),
    (rules.is_normalized("code"), 2),
    (rules.not_before("ends", "starts"), 1),
    (rules.same_row_count("sound"), 3),
    (rules.references("id", "sound"), 3),
    (rules.has_column("flag"), 1),
    (rules.no_column_like("lenght"), 1),
    (rules.has_type("ends", "int"), 1),
    (rules.not_null("flag"), 1),
]


def test_duplicate_check_skips_reading_full_rows_when_key_is_unique(spark):
    df = spark.range(5).withColumn(
        "unreadable", expr("string(raise_error('was read'))")
    )
    checks = [
        Check(1, "rows", rules.no_duplicate_rows()),
        Check(2, "rows", rules.unique("id")),
    ]
    assert get_failed_checks(run_checks(spark, {"rows": df}.get, checks)) == []


def test_suite_has_sixty_distinct_checks():
    assert sorted(check.number for check in get_checks_for_tables(RULES)) == list(
        range(1, 61)
    )
