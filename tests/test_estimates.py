"""Test that sketch and sample estimates stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from tests.support import run_sql
from tillhouse.reports import profiles
from tillhouse.reports.audits import stratified_order_sample
from tillhouse.reports.customers import approx_buyers_rollup


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_column_values(data_dir: str, table: str, column: str) -> list:
    rows = run_sql(
        data_dir, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
    ).fetchall()
    return [
        value
        for (value,) in rows
        if not (isinstance(value, float) and math.isnan(value))
    ]


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    estimates = profiles.approx_cardinality(spark, data_dir).collect()
    assert len(estimates) == 51
    for row in estimates:
        values = read_column_values(data_dir, row.table_name, row.column_name)
        assert row.value_count == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    estimates = profiles.approx_numeric_quantiles(spark, data_dir).collect()
    for table, columns in profiles.NUMERIC_COLUMNS.items():
        for column in columns:
            values = [
                float(value) for value in read_column_values(data_dir, table, column)
            ]
            rows = [row for row in estimates if row.column_name == column]
            assert sorted(row.percentile for row in rows) == list(profiles.PERCENTILES)
            for row in rows:
                rank = row.percentile / 100 * len(values)
                tolerance = 0.001 * len(values) + 1
                assert row.value_count == len(values)
                assert sum(value < row.estimate for value in values) <= rank + tolerance
                assert (
                    sum(value <= row.estimate for value in values) >= rank - tolerance
                )


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, data_dir):
    estimates = profiles.approx_hot_keys(spark, data_dir).collect()
    for column, table in profiles.SKEW_PRONE_COLUMNS.items():
        counts = Counter(read_column_values(data_dir, table, column))
        rows, total_count = [
            row for row in estimates if row.column_name == column
        ], counts.total()
        hot_keys = {
            value for value, count in counts.items() if count >= 0.004 * total_count
        }
        assert hot_keys <= {row.key_value for row in rows}
        for row in rows:
            assert row.value_count == total_count
            assert counts[row.key_value] >= 0.003 * total_count
            assert abs(row.row_estimate - counts[row.key_value]) <= 0.001 * total_count
