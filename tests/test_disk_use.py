"""Test the disk usage of stored tables."""

import math

import pytest
from tillhouse.runtime.workspace import materialize
from tillhouse.sources.tables import StoredTable

ROWS = 20_000


def test_random_ids_are_compressed_on_disk(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(
        spark.range(ROWS).selectExpr("md5(string(id)) AS id")
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 22 * ROWS
