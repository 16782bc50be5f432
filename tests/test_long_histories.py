"""Check that per-task sort size stays bounded as the snapshot history grows."""

import pytest

from bistrolake import catalog
from bistrolake.learning import naive_bayes
from bistrolake.operators import curation, saved_searches
from bistrolake.plans.inputs import Inputs
from bistrolake.primitives import parallel, ranking
from bistrolake.sources.scratch import materialize
from tests.builders import snapshot, write_tables
from tests.support import (
    assert_rows,
    assert_results_equal,
    with_read_counter,
    plan_metric,
    rows,
    session_with,
)

N_LISTINGS = 24_000
N_SNAPSHOTS = 240_000
TEXT_BYTES = 1000
N_FRESH, TASK_ROWS = 2000, 200


@pytest.fixture(scope="module")
def long_dir(spark, tmp_path_factory):
    """Write a single file of synthetic snapshots with wide, highly compressible rows."""
    data_dir = write_tables(tmp_path_factory.mktemp("long"))
    snapshots = spark.range(N_SNAPSHOTS, numPartitions=1).selectExpr(
        f"string(id % {N_LISTINGS}) AS id",
        "id AS ingest_seq",
        "id AS review_count",
        "false AS is_closed",
        f"repeat('x', {TEXT_BYTES}) AS name",
    )
    snapshots.write.mode("append").parquet(f"{data_dir}/raw_listings.parquet")
    return data_dir


@pytest.mark.parametrize("layer", ["dimension", "listings"])
def test_stale_snapshots_are_not_sorted_as_full_rows(spark, long_dir, layer):
    latest = getattr(Inputs(spark, long_dir), layer).select("review_count", "name")
    assert max(plan_metric(latest, "Sort", "peakMemory")) < N_SNAPSHOTS * TEXT_BYTES / 2
    expected = [(n,) for n in range(N_SNAPSHOTS - N_LISTINGS, N_SNAPSHOTS)]
    assert_rows(latest.select("review_count"), expected)


@pytest.mark.parametrize(
    "name",
    [
        "saved_search_results",
        "selected_listings",
        "predict_price_tier",
        "saved_search_kpis",
    ],
)
def test_prefiltering_history_preserves_results(spark, awkward_dir, monkeypatch, name):
    job = catalog.jobs()[name]
    expected = rows(job(spark, awkward_dir))
    monkeypatch.setattr(ranking, "_FEW_ROWS", 0)
    assert_rows(job(spark, awkward_dir), expected)


@pytest.fixture(scope="module")
def fresh_dir(tmp_path_factory):
    """Write a single file with one snapshot per listing, so prefiltering cannot drop any rows."""
    snapshots = [snapshot(f"{n:04}", price="$$") for n in range(N_FRESH)]
    searches = [{"search_id": 1, "selected_row": 1234}]
    data_dir = tmp_path_factory.mktemp("fresh")
    return write_tables(data_dir, raw_listings=snapshots, saved_searches=searches)


@pytest.fixture
def outgrown_spark(spark, monkeypatch):
    """Return a session where a few thousand rows far exceed the target shuffle partition size."""
    monkeypatch.setattr(ranking, "_FEW_ROWS", TASK_ROWS)
    monkeypatch.setattr(parallel, "_ROWS_PER_PARTITION", TASK_ROWS)
    return session_with(spark, {parallel.SHUFFLE_PARTITIONS: "2"})


def max_partition_rows(df):
    partition_sizes = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return max(size for _, size in partition_sizes.collect())


def track_checkpoint_sizes(monkeypatch, module):
    """Return a list that records the max partition row count of each checkpoint in `module`."""
    sizes = []

    def materialize_spy(df):
        checkpointed = materialize(df)
        sizes.append(max_partition_rows(checkpointed))
        return checkpointed

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return sizes


def test_selected_listings_repartitions_latest_snapshots(
    outgrown_spark, fresh_dir, monkeypatch
):
    sizes = track_checkpoint_sizes(monkeypatch, saved_searches)
    selected = catalog.jobs()["selected_listings"](outgrown_spark, fresh_dir)
    assert_rows(selected, [(1, 1234, True, "1234", "Place 1234", None, None)])
    assert max(sizes) < 2 * TASK_ROWS


@pytest.mark.parametrize("layer", ["dimension", "listings"])
def test_latest_snapshots_are_not_sorted_in_scan_stage(
    outgrown_spark, fresh_dir, layer
):
    latest = getattr(Inputs(outgrown_spark, fresh_dir), layer)
    assert len(plan_metric(latest, "Sort", "peakMemory")) == 1


def test_duplicates_of_latest_snapshot_do_not_cause_skew(
    outgrown_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranking, "_CROWD_ROWS", 2 * TASK_ROWS)
    older = [snapshot(str(n), None, review_count=1) for n in range(100)]
    newer = [snapshot(str(n), review_count=2) for n in range(50)]
    data_dir = write_tables(
        tmp_path, raw_listings=[*older, *newer, *[newer[0]] * N_FRESH]
    )
    raw = Inputs(outgrown_spark, data_dir).raw
    latest = curation.newest_snapshots(raw).select("id", "review_count")
    assert max(plan_metric(latest, "Exchange", "shuffleRecordsWritten")) < TASK_ROWS
    assert_rows(latest, [(str(n), 2 if n < 50 else 1) for n in range(100)])


def test_predict_price_tier_repartitions_listings(
    outgrown_spark, fresh_dir, monkeypatch
):
    sizes = track_checkpoint_sizes(monkeypatch, naive_bayes)
    tiers = catalog.jobs()["predict_price_tier"](outgrown_spark, fresh_dir)
    assert_rows(tiers, [(f"{n:04}", 2, 2) for n in range(N_FRESH)])
    latest_size, scored_size = sizes
    assert latest_size < 2 * TASK_ROWS
    # Each listing contributes two features to its partition.
    assert scored_size < TASK_ROWS


def test_saved_search_kpis_repartitions_latest_snapshots(
    outgrown_spark, fresh_dir, monkeypatch
):
    sizes = track_checkpoint_sizes(monkeypatch, saved_searches)
    kpis = catalog.jobs()["saved_search_kpis"](outgrown_spark, fresh_dir)
    actual = kpis.select("search_id", "n_matches", "n_total", "avg_rating", "n_cities")
    assert_rows(actual, [(1, N_FRESH, N_FRESH, 4.0, 1)])
    assert max(sizes) < 2 * TASK_ROWS


def test_saved_search_kpis_does_not_sort_entire_input_split(
    outgrown_spark, fresh_dir, monkeypatch
):
    sizes, latest_per_key = [], ranking.latest_per_key

    def latest_per_key_spy(df, keys, order_by):
        sizes.append(0 if df.isEmpty() else max_partition_rows(df))
        return latest_per_key(df, keys, order_by)

    monkeypatch.setattr(ranking, "latest_per_key", latest_per_key_spy)
    kpis = catalog.jobs()["saved_search_kpis"](outgrown_spark, fresh_dir)
    assert_rows(kpis.select("n_matches", "n_total"), [(N_FRESH, N_FRESH)])
    assert max(sizes) < 2 * TASK_ROWS


def test_stale_snapshots_of_hot_key_do_not_cause_skew(
    outgrown_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranking, "_CROWD_ROWS", N_FRESH)
    stale = [snapshot("0", review_count=1) for _ in range(10 * N_FRESH)]
    fresh = [snapshot(str(n), review_count=2) for n in range(N_FRESH)]
    raw = Inputs(
        outgrown_spark, write_tables(tmp_path, raw_listings=[*stale, *fresh])
    ).raw
    latest = curation.newest_snapshots(raw).select("id", "review_count")
    assert (
        sum(plan_metric(latest, "Exchange", "shuffleRecordsWritten"))
        < N_FRESH + TASK_ROWS
    )
    assert_rows(latest, [(str(n), 2) for n in range(N_FRESH)])


@pytest.mark.parametrize(("n_outdated", "n_scans"), [(0, 3), (10 * N_FRESH, 4)])
def test_history_is_counted_once(
    outgrown_spark, tmp_path, monkeypatch, n_outdated, n_scans
):
    monkeypatch.setattr(ranking, "_CROWD_ROWS", N_FRESH)
    snapshots = [snapshot("0", review_count=1) for _ in range(n_outdated)]
    snapshots += [snapshot(str(n), review_count=2) for n in range(N_FRESH)]
    data_dir = write_tables(tmp_path, raw_listings=snapshots)
    raw, n_read = with_read_counter(Inputs(outgrown_spark, data_dir).raw)
    latest = curation.newest_snapshots(raw).select("id", "review_count")
    assert_rows(latest, [(str(n), 2) for n in range(N_FRESH)])
    assert n_read.value == n_scans * len(snapshots)


@pytest.mark.parametrize("n_rows", [0, 1, 5000])
def test_prefilter_matches_plain_sort_on_nulls_and_duplicates(
    outgrown_spark, monkeypatch, n_rows
):
    monkeypatch.setattr(ranking, "_CROWD_ROWS", 2 * TASK_ROWS)
    df = outgrown_spark.range(n_rows).selectExpr(
        "IF(id % 5 = 0, NULL, id % 700) AS key",
        "IF(id % 7 = 0, NULL, id % 3) AS time",
        "nullif(id, 0) AS number",
    )
    args = df.union(df), ["key"], ["time", "number"]
    assert_results_equal(
        ranking.deduplicate_wide_rows(*args), ranking.latest_per_key(*args)
    )


@pytest.mark.parametrize(("version", "max_words"), [("0", 1000), ("id", 1)])
def test_partition_count_accounts_for_duplicates_and_saturated_filter(
    outgrown_spark, monkeypatch, version, max_words
):
    monkeypatch.setattr(ranking, "_MAX_WORDS", max_words)
    versions = outgrown_spark.range(N_FRESH).selectExpr(
        "id % 400 AS key", f"{version} AS version"
    )
    latest = ranking.deduplicate_wide_rows(versions, ["key"], ["version"])
    assert latest.rdd.getNumPartitions() == N_FRESH // TASK_ROWS


def test_hot_key_false_positives_are_deduplicated_before_shuffle(
    outgrown_spark, monkeypatch
):
    monkeypatch.setattr(ranking, "_MAX_WORDS", 1)
    monkeypatch.setattr(ranking, "_BUCKETS", 2)
    monkeypatch.setattr(ranking, "_CROWD_ROWS", 2 * TASK_ROWS)
    versions = outgrown_spark.range(N_FRESH).selectExpr(
        "least(id, 400) AS key", "id AS version"
    )
    latest = ranking.deduplicate_wide_rows(versions, ["key"], ["version"])
    assert max(plan_metric(latest, "Exchange", "shuffleRecordsWritten")) == 401
