"""Predict an order's delivery time and late-delivery probability at purchase time."""

from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.times import fractional_days
from tillhouse.models.training import (
    TEST_FROM,
    ModelStore,
    feature_vector,
    is_in_test_period,
    positive_probability,
    prepare_training_data,
)
from tillhouse.operators.joins import enrich
from tillhouse.plans.lake import Catalog, Lake
from tillhouse.plans.views import (
    DELIVERY_TIME,
    ESTIMATED_DELIVERY_DATE,
    PURCHASE_TIME,
    is_delivered_late,
    geocode_by_zip,
    shipping_km,
    get_zip_coordinates,
)
from tillhouse.runtime.session import run_concurrently
from tillhouse.runtime.workspace import materialize

# Cauchy loss scale: a residual this large gets half weight, and a mistyped year almost none.
ERROR_SCALE_DAYS = 20

# Shrinkage strength: at this many orders, a seller's history weighs as much as the global prior.
SELLER_PRIOR_ORDERS = 5

_TRANSIT_FEATURES = ("km / 1000", "km IS NULL", "ln(seller_count)")
_LATENESS_FEATURES = (
    *_TRANSIT_FEATURES,
    "asinh(expected_days / 10)",
    "tanh(promised_days / 60)",
    "tanh(ln((greatest(promised_days, 0) + 1) / (expected_days + 1)) / 2)",
)


class Shipments(NamedTuple):
    """Model inputs: ``orders`` has one row per order, ``sellers`` one per order-seller pair."""

    orders: DataFrame
    sellers: DataFrame

    def where(self, condition: str) -> "Shipments":
        """Return a copy with ``orders`` filtered by a SQL condition."""
        return self._replace(orders=self.orders.where(condition))


class DeliveryTimeModel:
    """Predicts delivery days from distance and seller count, plus the slowest seller's delay.

    The transit time is a persisted regression model. Seller delays are stored in a table because
    the number of sellers is unbounded.
    """

    def __init__(self, lake: Lake, name: str = "delivery_days"):
        self._transit = ModelStore(lake, f"{name}_transit")
        self._sellers = lake.table(f"{name}_seller_delays")

    def train(self, shipments: Shipments) -> DataFrame:
        """Train on the output of :func:`load_delivered_shipments` and save the model.

        Returns the orders with ``expected_days`` based on leave-one-out seller delays, which limits
        target leakage when it is used as a feature in a downstream model.
        """
        orders, sellers = shipments
        transit_model = _fit_robust_regression(
            _with_transit_features(prepare_training_data(orders, "actual_days"))
        )
        predictions = transit_model.transform(_with_transit_features(orders))
        residual = col("actual_days") - col("prediction")
        residuals = predictions.select(
            "order_id",
            _cauchy_weight(residual).alias("trust"),
            (_cauchy_weight(residual) * residual).alias("delay"),
        )
        seller_residuals = enrich(sellers, residuals, "order_id", how="inner")
        seller_stats = seller_residuals.groupBy("seller_id").agg(
            expr("sum(delay) AS total_delay"), expr("sum(trust) AS orders")
        )
        run_concurrently(
            orders.sparkSession,
            lambda: self._transit.save(transit_model),
            lambda: self._sellers.replace(seller_stats),
        )
        leave_one_out_delay = (
            f"(total_delay - delay) / (orders - trust + {SELLER_PRIOR_ORDERS})"
        )
        return self._expect(predictions, seller_residuals, leave_one_out_delay)

    def score(self, shipments: Shipments) -> DataFrame:
        """Add ``expected_days`` using the saved model. Requires ``km`` and ``seller_count``."""
        transit_model = self._transit.load(LinearRegressionModel)
        predictions = transit_model.transform(_with_transit_features(shipments.orders))
        smoothed_delay = f"total_delay / (orders + {SELLER_PRIOR_ORDERS})"
        return self._expect(predictions, shipments.sellers, smoothed_delay)

    def _expect(
        self, predictions: DataFrame, sellers: DataFrame, delay_expr: str
    ) -> DataFrame:
        max_delays = (
            enrich(sellers, self._sellers.read(), "seller_id")
            .groupBy("order_id")
            .agg(expr(f"max(zeroifnull({delay_expr})) AS slowest"))
        )
        return predictions.join(max_delays, "order_id", "left").selectExpr(
            "* EXCEPT (features, prediction, slowest)",
            "greatest(prediction + zeroifnull(slowest), 0) AS expected_days",
        )


class LatenessModel:
    """Predicts late-delivery probability by comparing promised and expected delivery times."""

    def __init__(self, lake: Lake, name: str = "late_delivery"):
        self._duration = DeliveryTimeModel(lake, name)
        self._classifier = ModelStore(lake, name)

    def train(self, shipments: Shipments) -> None:
        """Train on :func:`load_delivered_shipments` orders with a promised date; save the model."""
        training_data = prepare_training_data(
            self._duration.train(shipments), "is_late"
        )
        classifier = LogisticRegression(
            regParam=1e-4, maxIter=30, tol=1e-4, weightCol="weight"
        )
        self._classifier.save(classifier.fit(_with_lateness_features(training_data)))

    def score(self, shipments: Shipments) -> DataFrame:
        """Add ``late_probability``. Requires ``km``, ``seller_count`` and ``promised_days``."""
        duration_predictions, classifier = run_concurrently(
            shipments.orders.sparkSession,
            lambda: self._duration.score(shipments),
            lambda: self._classifier.load(LogisticRegressionModel),
        )
        probability = positive_probability().alias("late_probability")
        scored = classifier.transform(_with_lateness_features(duration_predictions))
        return scored.select(*shipments.orders.columns, probability)


def load_delivered_shipments(catalog: Catalog, test_from: date) -> Shipments:
    """Load orders with purchase and delivery timestamps, and the sellers of their items.

    The features ``seller_count``, ``km`` (to the farthest seller) and ``promised_days`` are known
    at purchase time; ``actual_days`` and ``is_late`` are the labels. Unknown values are null.
    """
    zip_coordinates = get_zip_coordinates(catalog)
    order_items = catalog.select("fact_order_items", "order_id", "seller_id")
    fact_orders = catalog.select(
        "fact_orders",
        "order_id",
        "customer_id",
        PURCHASE_TIME,
        DELIVERY_TIME,
        ESTIMATED_DELIVERY_DATE,
    )
    customers = geocode_by_zip(catalog, "customer", zip_coordinates, roughly=True)
    sellers, geocoded_orders = run_concurrently(
        order_items.sparkSession,
        lambda: materialize(order_items.dropna().distinct()),
        lambda: materialize(enrich(fact_orders, customers, "customer_id")),
    )
    route_features = (
        enrich(
            sellers,
            geocode_by_zip(catalog, "seller", zip_coordinates, roughly=True),
            "seller_id",
        )
        .transform(enrich, geocoded_orders, "order_id", keys_like=sellers)
        .groupBy("order_id")
        .agg(F.max(shipping_km()).alias("km"), expr("count(*) AS seller_count"))
    )
    orders = geocoded_orders.join(route_features, "order_id", "left").select(
        "order_id",
        is_in_test_period(PURCHASE_TIME, test_from).alias("is_test"),
        "seller_count",
        "km",
        fractional_days(PURCHASE_TIME, ESTIMATED_DELIVERY_DATE).alias("promised_days"),
        fractional_days(PURCHASE_TIME, DELIVERY_TIME).alias("actual_days"),
        is_delivered_late().alias("is_late"),
    )
    return Shipments(materialize(orders), sellers).where("actual_days IS NOT NULL")


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train and save the delivery time model on older orders, then score all delivered orders."""
    shipments = load_delivered_shipments(Catalog(spark, data_dir), test_from)
    model = DeliveryTimeModel(Lake(spark, lake_dir))
    model.train(shipments.where("NOT is_test"))
    return model.score(shipments).selectExpr(
        "order_id", "is_test", "actual_days", "expected_days AS predicted_days"
    )


def predict_late_delivery(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train and save the lateness model, then score all delivered orders with a promised date."""
    delivered = load_delivered_shipments(Catalog(spark, data_dir), test_from)
    shipments = delivered.where("is_late IS NOT NULL")
    model = LatenessModel(Lake(spark, lake_dir))
    model.train(shipments.where("NOT is_test"))
    return model.score(shipments).select(
        "order_id", "is_test", "is_late", "late_probability"
    )


def _cauchy_weight(residual: Column) -> Column:
    return 1 / (1 + (residual / ERROR_SCALE_DAYS) ** 2)


def _fit_robust_regression(training_data: DataFrame) -> LinearRegressionModel:
    """Fit reweighted least squares, with Cauchy weights from the labels and then the residuals."""
    regression = LinearRegression(solver="normal", regParam=1e-6, weightCol="trust")

    def fit(df: DataFrame, residual_expr: str) -> LinearRegressionModel:
        robust_weight = col("weight") * _cauchy_weight(expr(residual_expr))
        return regression.fit(
            df.select("features", "label", robust_weight.alias("trust"))
        )

    return fit(
        fit(training_data, "label").transform(training_data), "label - prediction"
    )


def _with_transit_features(shipments: DataFrame) -> DataFrame:
    return shipments.withColumn("features", feature_vector(_TRANSIT_FEATURES))


def _with_lateness_features(shipments: DataFrame) -> DataFrame:
    return shipments.withColumn("features", feature_vector(_LATENESS_FEATURES))
