"""Test the quality rules against held-out labels."""

import math

import pytest
from pyspark.sql.functions import expr
from tillhouse.llm.corpus import read_ratings, read_texts
from tillhouse.llm.quality_rules import (
    apply_rules,
    fit_log_ratios,
)
from tillhouse.llm.queries import rule_verdicts
from tillhouse.llm.ratings import CLEAN, JUNK

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_rules_drop_junk_and_keep_clean_text_in_holdout_set(spark, sample_dir):
    docs = read_texts(spark, sample_dir)
    rated_df = docs.join(read_ratings(spark, sample_dir), "doc_id")
    log_ratios = fit_log_ratios(
        docs, rated_df.where(f"grade = {CLEAN} AND doc_id % 2 = 0")
    )
    holdout_df = apply_rules(rated_df.where("doc_id % 2 = 1"), log_ratios).where(
        "NOT base_failed"
    )
    pass_rates = dict(holdout_df.groupBy("grade").agg(expr("avg(int(kept))")).collect())
    assert pass_rates[CLEAN] > 0.98 and pass_rates[JUNK] < 0.05
