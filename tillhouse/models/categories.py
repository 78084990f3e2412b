"""Predict a product's category from its dimensions and weight."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    ln,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import enrich
from tillhouse.plans.lake import Catalog
from tillhouse.runtime.workspace import materialize
from tillhouse.schemas import PRODUCT_MEASURE_COLUMNS

NUM_FOLDS = 4

# Smoothing added to the sum of squared deviations, so small categories do not get zero variance.
_PRIOR_SPREAD = 0.25


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, using out-of-fold predictions for labeled ones.

    Labeled products are split into folds, and unlabeled ones form a separate fold. Each fold is
    scored by a Gaussian naive Bayes model trained on the others, so a product's label never leaks
    into its prediction. One aggregation fits all the models, and one pass applies them.
    """
    # Treat infinite measurements as null; they would corrupt their category's statistics.
    log_features = (
        expr(f"ln(nullif({name}, double('inf'))) AS {name}")
        for name in PRODUCT_MEASURE_COLUMNS
    )
    known_category = expr(
        "if(missing_listing_info, NULL, product_category_name) AS known_category"
    )
    clean_products = Catalog(spark, data_dir).read("clean_products")
    products = clean_products.select("product_id", known_category, *log_features)
    labeled = products.where("known_category IS NOT NULL")
    fold = _find_valid_fold_assignment(labeled)
    if fold is None:
        null_prediction = expr("string(NULL) AS predicted_category")
        return products.select("product_id", "known_category", null_prediction)
    with_folds = products.withColumn(
        "fold", when(isnull("known_category"), NUM_FOLDS).otherwise(fold)
    )

    def score_category(model: Column) -> Column:
        feature_losses = (
            (col(name) - model[name]["mean"]) ** 2 / model[name]["variance"]
            + ln(model[name]["variance"])
            for name in PRODUCT_MEASURE_COLUMNS
        )
        score = ln(model["n"]) - sum(map(zeroifnull, feature_losses)) / 2
        return struct(score, model["category"].alias("category"))

    prediction = array_max(transform("models", score_category))["category"]
    with_models = enrich(
        with_folds,
        materialize(_fit_fold_models(with_folds.where(f"fold < {NUM_FOLDS}"))),
        "fold",
    )
    return with_models.select(
        "product_id", "known_category", prediction.alias("predicted_category")
    )


def _fit_fold_models(labeled: DataFrame) -> DataFrame:
    """For each fold, compute every category's out-of-fold count, feature means and variances."""
    power_sums = [
        F.sum(col(m) ** p).alias(f"{m}_{p}")
        for m in PRODUCT_MEASURE_COLUMNS
        for p in (0, 1, 2)
    ]

    def compute_moments(name: str) -> Column:
        count, total, sum_squares = (F.sum(f"{name}_{power}") for power in (0, 1, 2))
        variance = (sum_squares - total * total / count + _PRIOR_SPREAD) / count
        return struct((total / count).alias("mean"), variance.alias("variance")).alias(
            name
        )

    return (
        labeled.groupBy("fold", col("known_category").alias("category"))
        .agg(expr("count(*) AS n"), *power_sums)
        .withColumn(
            "fold", expr(f"explode(array_remove(sequence(0L, {NUM_FOLDS}), fold))")
        )
        .groupBy("fold", "category")
        .agg(expr("sum(n) AS n"), *map(compute_moments, PRODUCT_MEASURE_COLUMNS))
        .groupBy("fold")
        .agg(
            collect_list(struct("category", "n", *PRODUCT_MEASURE_COLUMNS)).alias(
                "models"
            )
        )
    )


def _find_valid_fold_assignment(labeled: DataFrame, seed: int = 0) -> Column | None:
    """Return an assignment spanning multiple folds, or None for fewer than two labeled products."""
    fold = pmod(xxhash64(lit(seed), "product_id"), NUM_FOLDS)
    n_products, has_multiple_folds = labeled.agg(
        F.count("*"), F.min(fold) < F.max(fold)
    ).first()
    if n_products < 2:
        return None
    return (
        fold if has_multiple_folds else _find_valid_fold_assignment(labeled, seed + 1)
    )
