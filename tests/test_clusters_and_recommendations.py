"""Tests for clustering and recommendations against brute-force results."""

import math
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from bistrolake import catalog
from bistrolake.learning import clusters, recommendations
from bistrolake.plans import models
from bistrolake.plans.inputs import Inputs
from bistrolake.primitives.grid import CellLimits
from bistrolake.primitives.kmeans import cluster_groups
from tests.builders import categories, hours, snapshot, write_tables
from tests.support import assert_rows, assert_results_equal, plan_metric, run_sql


def assert_converged(points, labels, k, tolerance):
    """Assert that labels are contiguous and 99% of points are assigned to the nearest centroid."""
    assert set(labels) == set(range(min(k, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    excess = distances[np.arange(len(points)), labels] - distances.min(axis=1)
    assert (excess <= tolerance).sum() >= math.floor(0.99 * len(points))


def test_kmeans_converges_for_varied_group_sizes_and_near_duplicate_points(spark):
    points = spark.range(900).selectExpr(
        "CASE WHEN id < 2 THEN 'tiny' WHEN id < 40 THEN 'small' ELSE 'large' END AS group",
        "array(id % 3 * 4 + sin(id), IF(id = 899, 4000, cos(id * 7))) AS vector",
        "1L AS weight",
    )
    near_duplicates = spark.range(6).selectExpr(
        "'close'", "array(1D, id * 1e-13)", "1L"
    )
    clustered = cluster_groups(
        points.union(near_duplicates), 4, 2, tolerance=1e-4
    ).toPandas()
    assert len(clustered) == 906
    for _, group in clustered.groupby("group"):
        assert_converged(np.stack(group.vector), group.cluster_no.to_numpy(), 4, 1e-4)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_anchors_are_centroids_of_converged_clusters(request, spark, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    assignments = models.propose_anchors(spark, data_dir, str(tmp_path)).toPandas()
    located_sql = catalog.expand_sql(
        "SELECT * FROM {{restaurants}} WHERE {{is_located}}"
    )
    restaurants = run_sql(located_sql, data_dir).to_pandas().dropna(subset="city")
    assert sorted(assignments.id) == sorted(restaurants.id)
    for _, city in assignments.merge(restaurants, on=["id", "city"]).groupby("city"):
        scale = math.cos(math.radians(city.latitude.mean()))
        points = np.column_stack([city.latitude, city.longitude * scale])
        assert_converged(points, city.cluster_no.to_numpy(), 10, 1e-4)
        centroids = city.groupby("cluster_no")[["latitude", "longitude"]].transform(
            "mean"
        )
        assert np.allclose(
            city[["anchor_latitude", "anchor_longitude"]], centroids, rtol=0, atol=1e-9
        )
    stored_anchors = spark.read.parquet(str(tmp_path / "proposed_anchors"))
    sizes = Counter(zip(assignments.city, assignments.cluster_no))
    expected = [(*cluster, size) for cluster, size in sizes.items()]
    assert_rows(stored_anchors.select("city", "cluster_no", "n_listings"), expected)


def test_opening_pattern_clusters_explain_most_variance(spark, sample_dir, tmp_path):
    patterns = defaultdict(lambda: np.zeros(168))
    for row in run_sql(catalog.defining_sql("open_hours"), sample_dir).to_pylist():
        patterns[row["id"]][row["day"] * 24 + row["hour_of_day"]] = 1
    assignments = models.opening_pattern_clusters(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert sorted(assignments.id) == sorted(patterns)
    points = np.stack([patterns[listing_id] for listing_id in assignments.id])
    assert list(assignments.n_open_hours) == list(points.sum(axis=1))
    assert_converged(points, assignments.cluster_no.to_numpy(), 8, 1e-9)
    assert (
        assignments.squared_distance.sum()
        < 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    for cluster_no, size, centroid in spark.read.parquet(
        str(tmp_path / "opening_patterns")
    ).collect():
        mask = (assignments.cluster_no == cluster_no).to_numpy()
        assert size == mask.sum() and np.allclose(centroid, points[mask].mean(axis=0))
        assert np.allclose(
            assignments.squared_distance[mask],
            ((points[mask] - centroid) ** 2).sum(axis=1),
        )


@pytest.mark.parametrize(
    "cluster", [clusters.propose_anchors, clusters.opening_patterns]
)
def test_clusters_do_not_depend_on_partitioning(
    spark, shuffling_spark, awkward_dir, cluster
):
    baseline, _ = cluster(Inputs(spark, awkward_dir).restaurants)
    repartitioned, _ = cluster(
        Inputs(shuffling_spark, awkward_dir).restaurants.repartition(3)
    )
    assert_results_equal(repartitioned, baseline)


def test_recommendations_match_brute_force_top_k(spark, awkward_dir):
    profiles = recommendations.build_restaurant_profiles(
        Inputs(spark, awkward_dir).listings
    )
    profile_rows = profiles.collect()
    feature_counts = Counter(
        feature for profile in profile_rows for feature in profile.traits
    )

    def dissimilarity(a, b):
        min_frequency = min(
            map(feature_counts.get, set(a.traits) & set(b.traits)),
            default=len(profile_rows),
        )
        return math.log(min_frequency / 2, len(profile_rows)) + math.dist(
            a.style, b.style
        )

    expected = []
    for query in profile_rows:
        candidates = [
            row
            for row in profile_rows
            if row != query and set(query.traits) & set(row.traits)
        ]
        if max(map(feature_counts.get, query.traits)) <= 5:
            candidates = [row for row in profile_rows if row != query]
        top_k = sorted(dissimilarity(query, candidate) for candidate in candidates)[:5]
        expected += [
            (query.id, rank, math.exp(-value))
            for rank, value in enumerate(top_k, start=1)
        ]
    result = recommendations.find_most_similar(
        profiles, limits=CellLimits(crowded=10, refined=8)
    )
    assert_rows(result.select("id", "place", "similarity"), expected)


def test_recommendations_use_all_categories_and_hours_and_return_full_top_k(
    spark, tmp_path
):
    def make_listing(name, *titles, opens="1100"):
        periods = hours((0, opens, "1200"))
        return snapshot(name, categories=categories(*titles), business_hours=periods)

    raw = [
        make_listing("a", "A", "Shared"),
        make_listing("b", "B", "Shared"),
        make_listing("c", "C"),
        make_listing("d", "D"),
    ]
    raw += [make_listing(name, name.upper(), opens="1130") for name in "efg"]
    result = models.similar_restaurants(
        spark, write_tables(tmp_path, raw_listings=raw)
    ).collect()
    assert Counter(row.id for row in result) == dict.fromkeys("abcdefg", 5)
    top_matches = {
        row.id: (row.similar_id, row.shared) for row in result if row.place == 1
    }
    assert top_matches["b"] == ("a", "category") and top_matches["g"] == (
        "e",
        "nothing",
    )


def test_recommendations_outperform_random_baseline(spark, sample_dir):
    listings = {row.id: row for row in Inputs(spark, sample_dir).listings.collect()}
    result = models.similar_restaurants(spark, sample_dir).collect()
    pairs = [(listings[row.id], listings[row.similar_id]) for row in result]
    baseline_pairs = list(zip(listings.values(), list(listings.values())[1:]))
    assert Counter(query.id for query, _ in pairs) == dict.fromkeys(listings, 5)

    def score_diff(a, b):
        return abs((a.popularity_score or 0) - (b.popularity_score or 0))

    for is_similar in (
        lambda a, b: a.price == b.price,
        lambda a, b: bool(set(a.category_titles) & set(b.category_titles)),
        lambda a, b: score_diff(a, b) < 3,
    ):
        assert mean(is_similar(*p) for p in pairs) > 1.8 * mean(
            is_similar(*p) for p in baseline_pairs
        )


def single_feature_profiles(spark, vectors):
    profiles = [
        (f"{n:04}", [("category", 1)], vector)
        for n, vector in enumerate(vectors.tolist())
    ]
    schema = (
        "id string, traits array<struct<shared:string,trait:long>>, style array<double>"
    )
    return spark.createDataFrame(profiles, schema)


def test_common_feature_does_not_shuffle_candidate_pairs(shuffling_spark):
    vectors = np.random.default_rng(1).normal(size=(2000, 4))
    result = recommendations.find_most_similar(
        single_feature_profiles(shuffling_spark, vectors)
    )
    assert sum(plan_metric(result, "Exchange", "shuffleRecordsWritten")) < 6 * len(
        vectors
    )
    assert result.count() == 5 * len(vectors)


def test_ties_and_duplicate_vectors_rank_by_id_across_blocks(spark):
    vectors = np.random.default_rng(2).integers(0, 3, size=(300, 4)).astype(float)
    vectors[::7], vectors[1] = 2.0, 40.0
    expected = []
    for query_id, vector in enumerate(vectors):
        ranked = np.argsort(np.square(vectors - vector).sum(axis=1), kind="stable")
        top_k = ranked[ranked != query_id][:5]
        expected += [
            (f"{query_id:04}", rank, f"{n:04}") for rank, n in enumerate(top_k, start=1)
        ]
    profiles = single_feature_profiles(spark, vectors)
    result = recommendations.find_most_similar(
        profiles, limits=CellLimits(crowded=60, refined=8)
    )
    assert_rows(result.select("id", "place", "similar_id"), expected)
