"""Tests that estimates stay within their error bounds on inputs exceeding sketch capacity."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import collect_set, count, count_distinct

from bistrolake.operators import history, sketches
from bistrolake.plans import estimates
from bistrolake.sources.warehouse import Warehouse
from tests.builders import snapshot, write_tables
from tests.support import assert_rows, assert_results_equal

N_ROWS = 200_000


@pytest.fixture(scope="module")
def raw(spark):
    """Generate 60,000 IDs over four quarters, with a few names near the heavy-hitter thresholds."""
    return spark.range(N_ROWS, numPartitions=5).selectExpr(
        "string(pmod(xxhash64(id), 60000)) AS id",
        """CASE WHEN id % 400 = 0 AND id < 400 * 401 THEN 'above'
                WHEN id % 1000 = 1 AND id > 1 THEN 'below'
                WHEN id % 10 = 2 THEN ''
                WHEN id % 10 != 3 THEN string(id)
           END AS name""",
        "elt(int(id % 3 + 1), 'Marlow', ' marlow CA', 'Elm') AS city",
        "timestamp_seconds(1704067200 + id * 150) AS ingestion_timestamp",
    )


def with_duplicates(raw):
    return raw.union(raw.filter("city = 'Elm'")).repartition(3, "name")


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(raw):
    estimated, estimated_with_duplicates = (
        sketches.estimate_distinct_listings(sketches.city_quarter_sketches(df))
        for df in (raw, with_duplicates(raw))
    )
    cleaned = history.with_quarter(raw).replace(" marlow CA", "Marlow")
    exact_counts = cleaned.cube("city", "quarter_start").agg(
        count("*"), count_distinct("id")
    )
    expected = {(row[0], row[1]): row[2:] for row in exact_counts.collect()}
    for _, city, quarter, n_rows, n_listings in estimated.collect():
        assert (n_rows, pytest.approx(n_listings, rel=0.04)) == expected.pop(
            (city, quarter)
        )
    assert not expected
    assert_results_equal(
        estimated.drop("n_rows"), estimated_with_duplicates.drop("n_rows")
    )


def test_stored_sketches_reproduce_totals_including_empty_id(spark, tmp_path):
    rows = [
        snapshot(""),
        snapshot("a"),
        snapshot("a", "2024-01-01"),
        snapshot("b", city=None),
    ]
    warehouse = Warehouse.open(spark)
    data_dir = write_tables(tmp_path, raw_listings=rows)
    estimates.approx_distinct_listings(spark, data_dir, warehouse.root)
    totals = sketches.estimate_distinct_listings(
        spark.read.parquet(warehouse.path("city_quarter_sketches"))
    )
    expected = [("city", "Marlow", None, 3, 2), ("all", None, None, 3, 2)]
    assert_rows(totals.filter("quarter_start IS NULL"), expected)


def test_quarter_overlap_is_within_tolerance_and_ignores_duplicates(raw):
    id_sets = history.with_quarter(raw).groupBy("quarter_start").agg(collect_set("id"))
    ids = {quarter: set(quarter_ids) for quarter, quarter_ids in id_sets.collect()}
    overlaps = sorted(sketches.estimate_quarter_overlap(raw).collect())
    assert [row[:2] for row in overlaps] == list(combinations(sorted(ids), 2))
    for a, b, union_size, intersection_size in overlaps:
        tolerance = 0.04 * len(ids[a] | ids[b])
        assert union_size == pytest.approx(len(ids[a] | ids[b]), abs=tolerance)
        assert intersection_size == pytest.approx(len(ids[a] & ids[b]), abs=tolerance)
    assert_rows(sketches.estimate_quarter_overlap(with_duplicates(raw)), overlaps)


def test_frequent_values_include_only_heavy_hitters(raw):
    actual = {
        row[:2]: row[2:]
        for row in sketches.find_frequent_values(raw, ["id", "name"]).collect()
    }
    assert actual == {
        ("name", "above"): (pytest.approx(401, abs=N_ROWS / 1000), N_ROWS),
        ("name", ""): (pytest.approx(N_ROWS / 10, abs=N_ROWS / 1000), N_ROWS),
    }


def test_quantiles_are_observed_scores_within_one_percent_rank_error(spark):
    listings = spark.range(60_000, numPartitions=7).selectExpr(
        "IF(id % 9 = 0, NULL, round(pow(id, 0.3), 3)) AS popularity_score",
        "array('all', 'all', IF(id % 5000 = 1, 'rare', NULL)) AS category_titles",
    )
    scored_rows = listings.dropna().collect()
    quantiles = sketches.estimate_score_quantiles(listings).collect()
    assert len(quantiles) == 2 * len(sketches.PERCENTILES)
    for category, pct, n_listings, score in quantiles:
        scores = sorted(row[0] for row in scored_rows if category in row[1])
        assert n_listings == len(scores) and score in scores
        assert bisect_left(scores, score) <= (pct + 1) / 100 * n_listings + 1
        assert bisect_right(scores, score) >= (pct - 1) / 100 * n_listings - 1
