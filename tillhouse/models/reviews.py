"""Predict low review scores from order features or review text."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, datediff, expr

from tillhouse.functions.text import words
from tillhouse.functions.times import day_of, fractional_days
from tillhouse.models.training import (
    TEST_FROM,
    ModelStore,
    feature_vector,
    is_in_test_period,
    positive_probability,
    prepare_training_data,
)
from tillhouse.plans.lake import Catalog, Lake
from tillhouse.plans.views import (
    DELIVERY_TIME,
    ESTIMATED_DELIVERY_DATE,
    PURCHASE_TIME,
    is_low_score,
)
from tillhouse.runtime.workspace import materialize
from tillhouse.schemas import REVIEW_TEXT_COLUMNS

NUM_HASH_FEATURES = 2**16

_ORDER_FACT_COLUMNS = (
    "order_status",
    "nums_items",
    "nums_unique_sellers",
    "total_price",
    "total_freight",
    "nums_payments",
)
_ORDER_FEATURES = (
    "days_late > 0",
    "ln(1 + greatest(days_late, 0))",
    "asinh(delivery_days / 10)",
    "delivery_days IS NULL",
    "order_status != 'delivered'",
    "order_status IN ('canceled', 'unavailable')",
    "nums_items IS NULL",
    "ln(nums_items)",
    "nums_unique_sellers > 1",
    "ln(1 + greatest(total_price, 0))",
    "ln(1 + greatest(total_freight, 0))",
    "nums_payments > 1",
)


@dataclass(frozen=True)
class LowScoreModel:
    """A persisted logistic regression that predicts ``is_low`` from the output of ``featurize``."""

    store: ModelStore
    featurize: Callable[[DataFrame], DataFrame]
    scaled: bool

    def train(self, examples: DataFrame) -> None:
        """Fit the model on rows with a non-null ``is_low`` and save it."""
        classifier = LogisticRegression(
            regParam=1e-3,
            maxIter=25,
            tol=1e-4,
            standardization=self.scaled,
            weightCol="weight",
        )
        self.store.save(
            classifier.fit(self.featurize(prepare_training_data(examples, "is_low")))
        )

    def score(self, frame: DataFrame) -> DataFrame:
        """Add a ``low_probability`` column using the saved model."""
        scored = self.store.load(LogisticRegressionModel).transform(
            self.featurize(frame)
        )
        return scored.select(
            *frame.columns, positive_probability().alias("low_probability")
        )


def get_order_model(lake: Lake) -> LowScoreModel:
    """Return the model based on order status, delivery, item and payment features."""
    return LowScoreModel(
        ModelStore(lake, "low_review"), _with_order_features, scaled=True
    )


def get_text_model(lake: Lake) -> LowScoreModel:
    """Return the model based on ``words``. Scaling is disabled to avoid overfitting rare words."""
    return LowScoreModel(
        ModelStore(lake, "review_text"), _with_text_features, scaled=False
    )


def predict_low_review(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a model to predict 1-2 star reviews and score all orders, including unreviewed ones."""
    orders = materialize(
        Catalog(spark, data_dir)
        .select(
            "fact_orders",
            "order_id",
            "review_score",
            PURCHASE_TIME,
            DELIVERY_TIME,
            ESTIMATED_DELIVERY_DATE,
            *_ORDER_FACT_COLUMNS,
        )
        .select(
            "order_id",
            is_in_test_period(PURCHASE_TIME, test_from).alias("is_test"),
            is_low_score().alias("is_low"),
            fractional_days(PURCHASE_TIME, DELIVERY_TIME).alias("delivery_days"),
            datediff(day_of(DELIVERY_TIME), day_of(ESTIMATED_DELIVERY_DATE)).alias(
                "days_late"
            ),
            *_ORDER_FACT_COLUMNS,
        )
    )
    model = get_order_model(Lake(spark, lake_dir))
    model.train(orders.where("NOT is_test"))
    return model.score(orders).select(
        "order_id", "is_test", "is_low", "low_probability"
    )


def classify_review_text(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a low-score classifier on the review title and message, and score every comment."""
    comments = materialize(
        Catalog(spark, data_dir)
        .read("clean_reviews")
        .where("has_comment")
        .select(
            "review_id",
            is_in_test_period("review_creation_date", test_from).alias("is_test"),
            is_low_score().alias("is_low"),
            words(concat_ws(" ", *REVIEW_TEXT_COLUMNS)).alias("words"),
        )
    )
    model = get_text_model(Lake(spark, lake_dir))
    model.train(comments.where("NOT is_test"))
    return model.score(comments).drop("words")


def _with_order_features(orders: DataFrame) -> DataFrame:
    return orders.withColumn("features", feature_vector(_ORDER_FEATURES))


def _with_text_features(comments: DataFrame) -> DataFrame:
    """Hash unigrams and bigrams. Bigrams capture negation; binary features reduce length bias."""
    with_unigrams = comments.withColumn("words", expr("coalesce(words, array())"))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        with_unigrams
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", concat("words", "pairs"))
    )
