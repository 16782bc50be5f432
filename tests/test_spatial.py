"""Tests comparing spatial queries with brute force, using limits that most grid cells exceed."""

import random

import pytest
from pyspark.sql.functions import col, collect_set, count, expr, lit, regexp_replace

from bistrolake import catalog
from bistrolake.operators import duplicates
from bistrolake.plans.inputs import Inputs
from bistrolake.primitives import grid, nearby
from bistrolake.primitives.components import connected_components
from bistrolake.primitives.grid import CellLimits
from tests.builders import anchor, snapshot, write_tables
from tests.support import assert_matches_sql, assert_rows, haversine_m

TIGHT_CELL_LIMITS = CellLimits(crowded=30, refined=20)


def generate_points(seed):
    """Generate coincident points and dense, sparse, antimeridian, polar and global clusters."""
    rng = random.Random(seed)

    def generate_cluster(latitude, longitude, lat_spread, lng_spread, size):
        for _ in range(size):
            jittered_lng = longitude + rng.uniform(-lng_spread, lng_spread)
            yield latitude + rng.uniform(-lat_spread, lat_spread), (
                jittered_lng + 180
            ) % 360 - 180

    return [
        *[(38.8, -117.2)] * 12,
        *generate_cluster(38.8, -117.2, 0.0008, 0.0008, 120),
        *generate_cluster(38.8, -117.2, 0.01, 0.01, 50),
        *generate_cluster(-12.0, 180.0, 0.002, 0.002, 50),
        *generate_cluster(89.999, 0.0, 0.001, 180.0, 30),
        *generate_cluster(0.0, 0.0, 80.0, 180.0, 6),
    ]


QUERIES = generate_points(1)
TARGETS = generate_points(2)


def neighbors_by_distance(point, radius_m):
    distances = (
        (haversine_m(point, target), target_id)
        for target_id, target in enumerate(TARGETS)
    )
    return sorted(pair for pair in distances if pair[0] <= radius_m)


@pytest.fixture
def sides(spark):
    def create_points_df(points, id_col):
        rows = [(point_id, *point) for point_id, point in enumerate(points)]
        return spark.createDataFrame(
            rows, f"{id_col} int, latitude double, longitude double"
        )

    return (
        create_points_df(QUERIES, "query").checkpoint(),
        create_points_df(TARGETS, "target").checkpoint(),
    )


def test_pairs_and_totals_within_per_query_radius(sides):
    queries, targets = sides
    weighted = targets.selectExpr(
        "*", "bigint(target % 3 + 1) AS weight", "target % 2 AS parity"
    )
    index = nearby.SurfaceIndex(weighted, 300, limits=TIGHT_CELL_LIMITS)
    radius = col("query") % 4 * 100
    pairs = [
        (query, target, distance)
        for query, point in enumerate(QUERIES)
        for distance, target in neighbors_by_distance(point, query % 4 * 100)
    ]
    assert_rows(
        index.within(queries, radius).select("query", "target", "distance_m"), pairs
    )

    totals = {}
    for query, target, _ in pairs:
        totals[query, target % 2] = totals.get((query, target % 2), 0) + target % 3 + 1
    result = index.total_within(queries, radius, ["parity"]).select(
        "query", "parity", "total"
    )
    assert_rows(result, [(*key, total) for key, total in totals.items()])


@pytest.mark.parametrize("reach_m", [400.0, nearby.UNBOUNDED_DISTANCE_M])
def test_k_nearest_breaks_ties_by_lowest_id(sides, reach_m):
    id_cols = {"query_id": "query", "target_id": "target"}
    result = nearby.find_k_nearest(
        *sides, **id_cols, k=3, reach_m=reach_m, limits=TIGHT_CELL_LIMITS
    )
    expected = [
        (query, rank, target, distance)
        for query, point in enumerate(QUERIES)
        for rank, (distance, target) in enumerate(
            neighbors_by_distance(point, reach_m)[:3], start=1
        )
    ]
    assert_rows(result.select("query", "place", "target", "distance_m"), expected)


def test_nearest_candidates_are_pruned_in_dense_cells(sides):
    queries, targets = sides
    index = nearby.SurfaceIndex(targets, 400, limits=CellLimits(crowded=30, refined=13))
    candidates = index.nearest_candidates(queries, lit(400), ["query"], k=1)
    assert candidates.count() < index.within(queries, lit(400)).count() / 3


def test_top_k_within_radius_scans_until_k_targets_are_eligible(sides):
    result = nearby.find_top_k_within_radius(
        *sides,
        reach_m=200,
        eligible=expr("target % (query % 40 + 1) = 0"),
        sort_key=-col("target"),
        keep=["target"],
        k=3,
        limits=CellLimits(crowded=30, refined=4),
    )
    expected = []
    for query, point in enumerate(QUERIES):
        eligible = [
            (t, d)
            for d, t in neighbors_by_distance(point, 200)
            if t % (query % 40 + 1) == 0
        ]
        top_k = sorted(eligible, reverse=True)[:3]
        expected += [(query, rank, *pair) for rank, pair in enumerate(top_k, start=1)]
    assert_rows(result.select("query", "place", "target", "distance_m"), expected)


@pytest.fixture
def meetings(monkeypatch):
    """Capture candidate pairs from direct grid joins, before distances are computed."""
    candidate_dfs, original_join = [], grid.skew_join

    def spy_join(large_df, small_df, keys, how="inner"):
        joined = original_join(large_df, small_df, keys, how)
        if {"_q0", "_t0"} <= set(joined.columns):
            candidate_dfs.append(joined)
        return joined

    monkeypatch.setattr(grid, "skew_join", spy_join)
    return candidate_dfs


@pytest.mark.parametrize(
    "name", ["coverage_gaps", "neighborhood_leaders", "split_dense_cells"]
)
def test_large_radius_adds_no_candidates_for_other_anchors(
    spark, tmp_path, meetings, name
):
    points = [(40 + n / 10, -100.0) for n in range(40)]
    raw = [
        snapshot(str(lat), latitude=lat + 0.01, longitude=lng) for lat, lng in points
    ]
    anchors = [anchor(n, *point) for n, point in enumerate(points)]
    counts = []
    for large_anchors in ([], [anchor(99, 42.0, -100.0, radius_m=900_000)]):
        data_dir = write_tables(
            tmp_path / str(len(large_anchors)),
            raw_listings=raw,
            anchors=anchors + large_anchors,
        )
        meetings.clear()
        result = catalog.jobs()[name](spark, data_dir)
        assert_matches_sql(result, catalog.defining_sql(name), data_dir)
        counts.append(
            sum(pairs.filter("radius_m <= 3000").count() for pairs in meetings)
        )
    assert 0 < counts[0] == counts[1] < len(points) ** 2 / 2


def test_remote_listing_has_few_candidate_anchors(spark, tmp_path, meetings):
    anchors = [anchor(n, 40 + n // 25 / 10, -100 + n % 25 / 10) for n in range(500)]
    raw = [
        snapshot(str(lat), latitude=lat, longitude=lng)
        for lat, lng in [(30, -90), (39.7, -99)]
    ]
    data_dir = write_tables(tmp_path, raw_listings=raw, anchors=anchors)
    result = catalog.jobs()["nearest_anchor"](spark, data_dir)
    assert_matches_sql(result, catalog.defining_sql("nearest_anchor"), data_dir)
    assert 0 < sum(pairs.count() for pairs in meetings) < len(anchors) / 5


def test_connected_components_of_chain_star_and_cycle(spark):
    edges = [
        *((f"chain{n}", f"chain{n + 1}") for n in range(150)),
        *((f"hub{n}", "hub0") for n in range(100)),
        *((f"ring{n}", f"ring{(n + 1) % 9}") for n in list(range(9)) * 2),
        ("pair0", "pair1"),
        (None, "pair0"),
    ]
    labels = connected_components(spark.createDataFrame(edges, "a string, b string"))
    components = labels.groupBy("component").agg(
        collect_set(regexp_replace("node", r"\d", "")), count("*")
    )
    expected = [(["chain"], 151), (["hub"], 100), (["ring"], 9), (["pair"], 2)]
    assert_rows(components.drop("component"), expected)


def test_signature_blocking_finds_duplicates_in_dense_cells(spark, tmp_path):
    rng = random.Random(3)

    def add_typos(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "é", "k", "𠮷"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    names = ("ab", "aaaa", "kettle", "copperkettle", "thelongmadeupnameofatearoom")
    raw = [
        snapshot(
            f"r{n}", name=add_typos(rng.choice(names)), latitude=lat, longitude=lng
        )
        for n, (lat, lng) in enumerate(QUERIES)
    ]
    data_dir = write_tables(tmp_path, raw_listings=raw)
    listings = Inputs(spark, data_dir).listings
    rule = duplicates.DuplicateRule(cell_rows=20)
    pairs = duplicates.find_duplicate_pairs(listings, rule)
    assert_matches_sql(pairs, catalog.defining_sql("duplicate_listing_pairs"), data_dir)
    groups = duplicates.find_duplicate_groups(listings, rule)
    assert_matches_sql(
        groups, catalog.defining_sql("duplicate_listing_groups"), data_dir
    )


def test_location_clusters_are_linked_by_their_closest_members(spark, tmp_path):
    def make_snapshots(id_prefix, latitude, *offsets_m):
        points = (
            {"latitude": latitude + offset / 111_195, "longitude": 5.0}
            for offset in offsets_m
        )
        return [
            snapshot(f"{id_prefix}{n}", name="Kettle", **point)
            for n, point in enumerate(points)
        ]

    raw = make_snapshots("linked", 10.0, 0, 1, 100.5) + make_snapshots(
        "apart", 20.0, 0, 1, 101.5
    )
    listings = Inputs(spark, write_tables(tmp_path, raw_listings=raw)).listings
    groups = duplicates.find_duplicate_groups(listings)
    sizes = groups.select("group_id", "group_size").distinct()
    assert_rows(sizes, [("linked0", 3), ("apart0", 2), ("apart2", 1)])
