"""Test that models outperform simple baselines on held-out rows without data leakage."""

import math
import random
import statistics
from collections import Counter
from datetime import date

import numpy as np
import pytest

from tests.marketplace import generate_dirty_marketplace
from tests.support import assert_rows, run_sql, fetch_sql_rows, write_tables
from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.models import categories, delivery, hubs, offers, reviews, topics


def area_under_curve(rows, label_col: str, score_col: str) -> float:
    test_rows = [row for row in rows if row.is_test and row[label_col] is not None]
    negatives = np.sort([row[score_col] for row in test_rows if not row[label_col]])
    positives = [row[score_col] for row in test_rows if row[label_col]]
    ranks = [np.searchsorted(negatives, positives, side) for side in ("left", "right")]
    return np.mean(ranks) / len(negatives)


def fetch_sales(data_dir: str) -> list[tuple]:
    """Return customer, product, category, purchase time and price for sales of known products."""
    return run_sql(
        data_dir,
        f"""SELECT customer_unique_id, product_id, product_category_name_english,
                order_purchase_timestamp, coalesce(price, 0)
            FROM raw_order_items
            JOIN ({equivalent_sql("dim_products")}) USING (product_id)
            JOIN ({equivalent_sql("clean_orders")}) USING (order_id)
            LEFT JOIN raw_customers USING (customer_id)
            WHERE order_purchase_timestamp IS NOT NULL""",
    ).fetchall()


def test_late_delivery_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    rows = delivery.predict_late_delivery(spark, large_dir).collect()
    assert area_under_curve(rows, "is_late", "late_probability") > 0.75
    bias = statistics.mean(
        row.late_probability - row.is_late for row in rows if row.is_test
    )
    assert abs(bias) < 0.015


def test_low_review_model_meets_auc_threshold(spark, large_dir):
    rows = reviews.predict_low_review(spark, large_dir).collect()
    assert area_under_curve(rows, "is_low", "low_probability") > 0.75


def test_review_text_classifier_meets_auc_threshold(spark, large_dir):
    rows = reviews.classify_review_text(spark, large_dir).collect()
    assert area_under_curve(rows, "is_low", "low_probability") > 0.85


def test_review_text_prediction_ignores_case_accents_and_own_score(spark, tmp_path):
    # Synthetic review comments.
    train_set = [("Não chegou", 1), ("Chegou cedo", 5)] * 10
    test_set = [
        (" NAO CHEGOU\t", 5),
        ("não chegou", 5),
        ("chegou cedo", 1),
        ("", None),
    ] * 20
    rows = [
        (f"{day}-{n:02d}", "o", score, None, text, day, None)
        for day, comments in (("2024-01-01", train_set), ("2024-07-01", test_set))
        for n, (text, score) in enumerate(comments)
    ]
    scored_df = reviews.classify_review_text(
        spark, write_tables(tmp_path, raw_reviews=rows)
    )
    uppercase, lowercase, positive, blank = (
        scored_df.where("is_test").orderBy("review_id").take(4)
    )
    assert uppercase.low_probability == lowercase.low_probability > 0.9
    assert positive.low_probability < blank.low_probability < lowercase.low_probability


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    before = delivery.predict_late_delivery(spark, awkward_dir).collect()
    test_order_ids = {row.order_id for row in before if row.is_test}
    assert 0 < len(test_order_ids) < len(before)
    tables = generate_dirty_marketplace()
    tables["raw_orders"] = [
        (*order[:6], "2030-01-01", order[7]) if order[0] in test_order_ids else order
        for order in tables["raw_orders"]
    ]
    after = delivery.predict_late_delivery(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    assert all(row.is_late for row in after if row.is_test)
    expected = {row.order_id: pytest.approx(row.late_probability) for row in before}
    assert {row.order_id: row.late_probability for row in after} == expected


def test_category_model_outperforms_majority_class_baseline(spark, large_dir):
    rows = categories.predict_product_category(spark, large_dir).collect()
    counts = Counter(
        row.known_category for row in rows if row.known_category is not None
    )
    assert len(rows) == len(fetch_sql_rows(large_dir, "clean_products"))
    assert {row.predicted_category for row in rows} <= set(counts)
    assert sum(r.predicted_category == r.known_category for r in rows) >= 2 * max(
        counts.values()
    )


def test_product_category_does_not_leak_into_its_own_prediction(spark, tmp_path):
    products = [(name, name, 1, 1, 1.0, 2.0, 3.0, 4.0) for name in "ab"]
    data_dir = write_tables(tmp_path, raw_products=products)
    predictions_df = categories.predict_product_category(spark, data_dir)
    assert_rows(predictions_df, [("a", "a", "b"), ("b", "b", "a")])


def test_hub_clustering_assigns_nearest_centroid_with_near_optimal_cost(
    spark, sample_dir
):
    geo_rows = fetch_sql_rows(sample_dir, "clean_geolocation")
    geo_by_zip = {row["geolocation_zip_code_prefix"]: row for row in geo_rows}
    rows = hubs.place_delivery_hubs(spark, sample_dir).collect()
    locations = [geo_by_zip[row.zip_code_prefix] for row in rows]
    points = np.array(
        [complex(loc["geolocation_lat"], loc["geolocation_lng"]) for loc in locations]
    )
    weights = np.array([row.customer_count for row in rows])
    sorted_hubs = sorted({(row.hub_lat, row.hub_lng, row.hub_id) for row in rows})
    assert [hub_id for *_, hub_id in sorted_hubs] == list(range(1, 13))

    def run_kmeans_step(centroids):
        distances = np.abs(points[:, None] - centroids)
        labels = distances.argmin(axis=1)
        means = [
            np.average(points, weights=weights * (labels == n))
            for n in np.unique(labels)
        ]
        return np.array(means), labels, (weights * distances.min(axis=1) ** 2).sum()

    hub_centroids = np.array([complex(lat, lng) for lat, lng, _ in sorted_hubs])
    means, labels, cost = run_kmeans_step(hub_centroids)
    assert (labels + 1).tolist() == [row.hub_id for row in rows]
    assert np.abs(means - hub_centroids).max() <= 0.05
    rng = np.random.default_rng(0)
    for _ in range(100):
        baseline_centroids = rng.choice(points, 12, replace=False)
        for _ in range(15):
            baseline_centroids, _, baseline_cost = run_kmeans_step(baseline_centroids)
        assert cost <= 1.1 * baseline_cost


def test_recommendation_task_count_scales_with_candidate_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    purchases_df = spark.range(30 * cores).selectExpr("id", "id % 30", "'c'")
    expected = offers.get_top_recommendations(purchases_df).collect()
    monkeypatch.setattr(offers, "CANDIDATES_PER_TASK", 480, raising=False)
    recommendations_df = offers.get_top_recommendations(purchases_df)
    assert_rows(recommendations_df, expected)
    assert recommendations_df.selectExpr("input_file_name()").distinct().count() > cores
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_topic_model_detects_rare_topic_and_counts_every_comment(spark, tmp_path):
    # Synthetic review comments: four common positive topics and one rare negative topic.
    rng = random.Random(0)
    rows = [("silent", "o", 3, None, "?", None, None)]
    for topic, score, count in [
        *((letter, 5, 2_000) for letter in "bcdf"),
        ("x", 1, 600),
    ]:
        terms = [f"{topic}u{a}{b}" for a in "ghjklmnp" for b in "bcdfqrstvz"]
        comments = (" ".join(rng.sample(terms, 5)) for _ in range(count))
        rows += [
            (f"{topic}{n}", "o", score, None, c, None, None)
            for n, c in enumerate(comments)
        ]
    topics_df = topics.review_topics(spark, write_tables(tmp_path, raw_reviews=rows))
    assert_rows(
        topics_df.select("topic_no", "review_count", "mean_score"),
        [
            (0, 1, 3.0),
            *((topic_no, 2_000, 5.0) for topic_no in (1, 2, 3, 4)),
            (5, 600, 1.0),
        ],
    )


def test_topic_model_recovers_synthetic_topics_and_their_ratings(spark, tmp_path):
    # Synthetic review comments: complaints about delivery and praise for the product.
    terms_by_score = {
        1: "entrega atrasou sumiu correio demorou parada semanas transporte".split(),
        5: "produto lindo firme acabamento cor macio perfeito tecido".split(),
    }
    rng = random.Random(0)
    rows = [
        (
            f"r{score}-{n}",
            "o",
            score,
            None,
            "a " + " ".join(rng.sample(terms, 4)),
            None,
            None,
        )
        for score, terms in terms_by_score.items()
        for n in range(100)
    ]
    blank_reviews = [
        row
        for row in generate_dirty_marketplace()["raw_reviews"]
        if not (row[4] or "").strip()
    ]
    data_dir = write_tables(tmp_path, raw_reviews=rows + blank_reviews)
    topics_df = topics.review_topics(spark, data_dir).where("topic_no > 0")
    negative, positive = topics_df.orderBy("mean_score").collect()
    assert set(negative.top_terms.split(", ")) == set(terms_by_score[1])
    assert set(positive.top_terms.split(", ")) == set(terms_by_score[5])
    assert (negative.review_count, negative.low_share, positive.low_share) == (
        100,
        1,
        0,
    )
    assert negative.low_lift > 1
    assert (len(negative.complaint_terms.split(", ")), positive.complaint_terms) == (
        8,
        "",
    )
