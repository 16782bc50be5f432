"""Tests that streaming jobs match batch results regardless of arrival order or interruptions."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bistrolake import catalog
from bistrolake.plans import refresh
from bistrolake.sources import files
from bistrolake.sources.warehouse import Warehouse
from bistrolake.streaming import feeds, marts, responses
from tests.builders import (
    add_file,
    at,
    hours,
    payload,
    response,
    snapshot,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    final_plan,
    rows,
    session_with,
)

STREAMED_TABLE = {
    "stream_dimension_upsert": "raw_listings",
    "stream_hours_upsert": "raw_listings",
    "stream_city_kpis": "raw_listings",
    "stream_unknown_cities": "raw_listings",
    "stream_closure_changes": "raw_listings",
    "stream_land_pages": "search_pages",
    "stream_fetch_quality": "search_pages",
    "stream_request_health": "search_pages",
    "stream_locate_demand": "locate_requests",
}


@pytest.fixture
def session(spark):
    return session_with(spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLE.items())
def test_stream_matches_batch_with_out_of_order_data_and_mid_batch_failure(
    session, awkward_tables, tmp_path, monkeypatch, name, table
):
    job = catalog.jobs()[name]
    records = awkward_tables[table]
    target = str(tmp_path / "warehouse")
    data_dir = write_tables(
        tmp_path / "input", **{**awkward_tables, table: records[0::3]}
    )
    job(session, data_dir, target)

    write_text = files.write_text

    def fail_after_commit(*args):
        write_text(*args)
        raise InterruptedError("stopped")

    add_file(data_dir, table, records[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "write_text", fail_after_commit)
        job(session, data_dir, target)

    add_file(data_dir, table, records[2::3] + records[:40])
    assert_matches_sql(
        job(session, data_dir, target), catalog.defining_sql(name), data_dir
    )


def test_late_snapshots_update_and_retract_feed_entries(session, tmp_path):
    raw = [snapshot(name, "2025-01-01") for name in ("moved", "withdrawn")]
    raw += [
        snapshot(name, "2025-03-01", is_closed=True) for name in ("moved", "withdrawn")
    ]
    data_dir = write_tables(tmp_path, raw_listings=raw)
    target = str(tmp_path / "warehouse")
    assert feeds.stream_closure_changes(session, data_dir, target).count() == 2

    late_snapshots = [
        snapshot("moved", "2025-02-01", is_closed=True),
        snapshot("withdrawn", "2025-03-01"),
    ]
    add_file(data_dir, "raw_listings", late_snapshots)
    feed = feeds.stream_closure_changes(session, data_dir, target)
    assert_rows(feed, [("moved", at("2025-02-01"), at("2025-01-01"), "closed")])


def test_city_is_removed_from_kpis_when_its_last_restaurant_moves(session, tmp_path):
    raw = [snapshot("a", city="Old"), snapshot("b", city="New", rating=float("nan"))]
    data_dir = write_tables(tmp_path, raw_listings=raw)
    target = str(tmp_path / "warehouse")
    assert marts.stream_city_kpis(session, data_dir, target).count() == 2

    updates = [
        snapshot(name, "2025-06-01", city="New", rating=3.0, review_count=0)
        for name in "ab"
    ]
    add_file(
        data_dir, "raw_listings", [*updates, snapshot("a", "2020-01-01", city="Older")]
    )
    assert_rows(
        marts.stream_city_kpis(session, data_dir, target), [("New", 2, 3.0, 0.0)]
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_city_kpis", "city_contributions"),
        ("stream_closure_changes", "closure_flags"),
    ],
)
def test_single_row_batch_reads_only_its_own_bucket(session, tmp_path, name, table):
    job = catalog.jobs()[name]
    target = tmp_path / "warehouse"
    data_dir = write_tables(
        tmp_path, raw_listings=[snapshot(str(n)) for n in range(300)]
    )
    job(session, data_dir, str(target))

    buckets = list(target.glob(f"{table}/*/bucket=*"))
    other_buckets = [
        bucket
        for bucket in buckets
        if "7" not in pq.read_table(bucket)["id"].to_pylist()
    ]
    assert len(other_buckets) == len(buckets) - 1 > 30
    for file in (file for bucket in other_buckets for file in bucket.glob("*.parquet")):
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    add_file(data_dir, "raw_listings", [snapshot("7", "2025-06-01", is_closed=True)])
    assert_matches_sql(
        job(session, data_dir, str(target)), catalog.defining_sql(name), data_dir
    )


def test_streamed_listings_propagate_to_marts_after_restart(
    session, tmp_path, monkeypatch
):
    lunch_hours = json.loads(hours((0, "1100", "1400")))
    data_dir = write_tables(
        tmp_path,
        raw_listings=[snapshot("stays"), snapshot("closes")],
        search_pages=[
            response([payload("closes", is_closed=True), payload("bad", rating=9.0)])
        ],
    )
    warehouse = Warehouse.open(session, str(tmp_path / "warehouse"))
    write_text = files.write_text
    responses.stream_land_pages(session, data_dir, warehouse.root)
    assert_rows(
        refresh.build_dimension(session, data_dir, warehouse.root)[["id"]], [("stays",)]
    )

    def fail_between_mart_commits(spark, path, text=""):
        if "opening_hours" in path and "_changes" in path:
            raise InterruptedError("stopped")
        write_text(spark, path, text)

    older_payloads = [
        payload(name, business_hours=lunch_hours) for name in ("closes", "opens")
    ]
    add_file(
        data_dir,
        "search_pages",
        [response(older_payloads, fetched_at=at("2025-06-01"))] * 2,
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "write_text", fail_between_mart_commits)
        responses.stream_pages_to_marts(session, data_dir, warehouse.root)
    result = responses.stream_pages_to_marts(session, data_dir, warehouse.root)
    assert_matches_sql(result, catalog.defining_sql("stream_pages_to_marts"), data_dir)

    streamed_marts = rows(warehouse.dimension.read()), rows(warehouse.hours.read())
    assert [row[0] for row in streamed_marts[1]] == ["opens"]
    refresh.rebuild_marts(session, data_dir, warehouse.root)
    assert (
        rows(warehouse.dimension.read()),
        rows(warehouse.hours.read()),
    ) == streamed_marts


def test_invalid_listings_are_quarantined_without_join_or_shuffle(
    session, tmp_path, monkeypatch
):
    mixed_page = response(
        [payload("bad", rating=9.0), payload("sound"), payload(None), None]
    )
    null_id_page = response(
        [payload("lost"), payload("lost", rating=9.0)], response_id=None
    )
    # The truncated body is synthetic test data.
    malformed_pages = [response(body=None), response(body='{"businesses": [')]
    pages = [mixed_page, mixed_page, null_id_page, response([]), *malformed_pages]
    data_dir = write_tables(tmp_path, search_pages=pages)
    target = tmp_path / "warehouse"
    plans, commit_folder = [], responses.commit_folder

    def spy_commit(df, folder):
        plans.append(final_plan(df))
        commit_folder(df, folder)

    monkeypatch.setattr(responses, "commit_folder", spy_commit)
    result = responses.stream_pages_to_marts(session, data_dir, str(target))
    assert_rows(result["id", "n_landed", "n_dimension"], [("sound", 1, 1)])
    quarantined = session.read.parquet(str(target / "landed_quarantine"))
    assert_rows(quarantined["page_pos", "id"], [(0, "bad"), (2, None), (3, None)])
    assert session.read.parquet(str(target / "landed_unreadable")).count() == len(
        malformed_pages
    )
    assert plans and not any("Join" in plan or "Exchange" in plan for plan in plans)
