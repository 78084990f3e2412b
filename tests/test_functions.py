"""Test column expressions on edge cases."""

import math
import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col
from tillhouse.functions import aggregates, text


def test_boolean_aggregates_handle_empty_input(spark):
    is_positive = col("id") > 0
    agg_exprs = aggregates.holds_for_all(is_positive), aggregates.holds_for_any(
        is_positive
    )
    assert spark.range(0).agg(*agg_exprs).first() == (True, False)
    assert spark.range(2).agg(*agg_exprs).first() == (False, True)
