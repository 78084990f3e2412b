"""Test graph, fuzzy matching and spatial operators against brute-force implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support import assert_rows, fetch_sql_rows
from tillhouse.operators.baskets import (
    build_basket_memberships,
    find_repeat_cooccurrence_edges,
)
from tillhouse.reports.cities import city_name_clusters
from tillhouse.reports.geography import zip_geometric_median


def find_connected_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return components


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def find_min_mean_distance(points: np.ndarray) -> float:
    """Minimize the mean distance to a centre by coarse-to-fine grid search, also trying input points."""
    centre = points.mean()
    radius = np.abs(points - points.mean()).max()
    steps = np.linspace(-1, 1, 21)
    for _ in range(40):
        grid = np.append(centre + radius * (steps[:, None] + 1j * steps), points[:50])
        mean_distances = np.abs(grid[:, None] - points).mean(axis=1)
        centre = grid[mean_distances.argmin()]
        radius = radius * 0.6
    return mean_distances.min()


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    rng = random.Random(3)
    small_baskets = [rng.sample(range(150), rng.randint(1, 4)) for _ in range(120)]
    best_seller_baskets = [[0, rng.randrange(1, 150)] for _ in range(60)]
    large_baskets = [
        [*range(100, 160)],
        [*range(140, 180)],
        [*range(90, 175, 4)],
        [*range(200, 220)],
    ]
    return small_baskets + best_seller_baskets + large_baskets


def test_edge_count_is_linear_for_two_large_baskets(spark):
    identical_baskets_df = spark.range(100_000).selectExpr("id % 2", "id DIV 2")
    assert (
        find_repeat_cooccurrence_edges(
            build_basket_memberships(identical_baskets_df)
        ).count()
        == 50_000
    )


def test_city_names_map_to_most_frequent_name_in_cluster(spark, sample_dir):
    geolocations = [
        row
        for row in fetch_sql_rows(sample_dir, "kept_pings")
        if None not in (row["city"], row["state"])
    ]
    counts = Counter((row["state"], row["city"]) for row in geolocations)
    cities_by_zip_state = defaultdict(set)
    for row in geolocations:
        cities_by_zip_state[row["zip"], row["state"]].add((row["state"], row["city"]))
    candidate_pairs = (
        pair
        for city_keys in cities_by_zip_state.values()
        for pair in combinations(city_keys, 2)
    )
    clusters = find_connected_components(
        (a, b) for a, b in candidate_pairs if edit_distance(a[1], b[1]) <= 2
    )
    expected = []
    for city_key, count in counts.items():
        cluster = clusters.get(city_key, {city_key})
        expected.append(
            (
                *city_key,
                count,
                min(cluster, key=lambda k: (-counts[k], k))[1],
                len(cluster),
            )
        )
    assert_rows(city_name_clusters(spark, sample_dir), expected)


def test_zip_geometric_median_minimizes_distance_to_valid_points(spark, awkward_dir):
    points_by_zip = defaultdict(list)
    for row in fetch_sql_rows(awkward_dir, "kept_pings"):
        points_by_zip[row["zip"]].append(complex(row["lat"], row["lng"]))
    medians = zip_geometric_median(spark, awkward_dir).collect()
    assert {m.zip_code_prefix: m.ping_count for m in medians} == {
        z: len(points_by_zip[z]) for z in points_by_zip
    }
    for median in medians:
        min_mean_distance = find_min_mean_distance(
            np.array(points_by_zip[median.zip_code_prefix])
        )
        assert median.mean_distance == pytest.approx(min_mean_distance, rel=0.001)
