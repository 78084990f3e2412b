"""Supervised learning utilities: time-based train/test split, feature vectors and model storage."""

import uuid
from collections.abc import Iterable
from datetime import date
from typing import TypeVar

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.plans.lake import Lake
from tillhouse.runtime.journal import CommitLog

# Models are trained on data before this date and evaluated on data from this date onward.
TEST_FROM = date(2024, 6, 1)

_PRIOR_WEIGHT = 1e-3

M = TypeVar("M", bound=MLReadable)


class ModelStore:
    """Versioned storage for a fitted model in the lake. Loading uses the latest version."""

    def __init__(self, lake: Lake, name: str):
        self._folder = f"{lake.folder}/models/{name}"
        self._versions = CommitLog(lake.spark, f"{self._folder}/_versions")

    def save(self, model: MLWritable) -> None:
        """Save a model as the latest version."""
        version = uuid.uuid4().hex
        model.save(f"{self._folder}/{version}")
        self._versions.append({"version": version})

    def load(self, model_class: type[M]) -> M:
        """Load the latest committed version of the model."""
        record = self._versions.latest()
        if record is None:
            raise LookupError(f"No model has been trained in {self._folder}")
        return model_class.load(f"{self._folder}/{record['version']}")


def is_in_test_period(timestamp_col: str, test_from: date) -> Column:
    """Return whether a row is in the test period. Null timestamps might be, so they count as test."""
    return expr(f"coalesce({timestamp_col} >= TIMESTAMP_NTZ '{test_from}', true)")


def feature_vector(expressions: Iterable[str]) -> Column:
    """Build a dense vector from SQL expressions, replacing nulls with 0."""
    values = ", ".join(
        f"coalesce(double({expression}), 0)" for expression in expressions
    )
    return array_to_vector(expr(f"array({values})"))


def prepare_training_data(examples: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled examples with ``label`` and ``weight`` columns, plus two placeholder rows.

    The placeholders have labels 0 and 1 and negligible weight. They allow a model to be fitted even
    for a new marketplace with no examples, or with examples of only one class.
    """
    labelled = examples.dropna(subset=[label_col]).selectExpr(
        "*", f"double({label_col}) AS label", "1D AS weight"
    )
    placeholders = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", f"{_PRIOR_WEIGHT}D AS weight"
    )
    return labelled.unionByName(placeholders, allowMissingColumns=True)


def positive_probability() -> Column:
    """Extract the positive-class (label 1) probability from a classifier's output."""
    return vector_to_array(col("probability"))[1]
