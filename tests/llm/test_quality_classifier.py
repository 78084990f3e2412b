"""Test the ordinal model on simulated data and the quality classifier on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr
from tillhouse.llm.corpus import read_ratings, read_texts
from tillhouse.llm.ordinal import SparseRows, fit_ordinal
from tillhouse.llm.quality_classifier import fit_classifier, grade_documents
from tillhouse.llm.ratings import CLEAN, JUNK, TOXIC

RATINGS_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_weights_and_ordered_thresholds():
    rng, n_samples = np.random.default_rng(0), 6000
    features = rng.normal(size=(n_samples, 3))
    weights = [2, -1, 0]
    thresholds = [-2, -0.5, 1, 3]
    grades = 1 + np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=n_samples)
    )
    sparse_features = SparseRows(
        np.arange(n_samples + 1) * 3, np.tile([10, 20, 30], n_samples), features.ravel()
    )
    model = fit_ordinal(sparse_features, grades)
    assert model.grades.tolist() == [1, 2, 3, 4, 5]
    assert model.thresholds == pytest.approx(thresholds, abs=0.25)
    assert model.weights[:2] == pytest.approx(weights[:2], abs=0.25)
    probabilities = model.probabilities(sparse_features)
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)


def test_predicted_grades_match_held_out_labels(spark, large_dir):
    docs = read_texts(spark, large_dir)
    ratings_df = read_ratings(spark, large_dir)
    model = fit_classifier(docs, ratings_df.where("doc_id % 4 != 0"))
    holdout_df = grade_documents(
        docs.join(ratings_df.where("doc_id % 4 = 0"), "doc_id"), model, CLEAN
    )
    metrics_df = holdout_df.groupBy("grade").agg(
        expr("avg(int(kept))"), avg("expected_grade")
    )
    pass_rates, mean_predictions = zip(
        *(row[1:] for row in sorted(metrics_df.collect())), strict=True
    )
    assert (
        pass_rates[JUNK] < 0.02
        and pass_rates[TOXIC] < 0.03
        and pass_rates[CLEAN] > 0.98
    )
    assert mean_predictions == pytest.approx([TOXIC, JUNK, CLEAN], abs=0.2)
