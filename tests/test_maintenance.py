"""Check that merges, repairs, compaction and backfills match the result of a full rebuild."""

import json
from datetime import date

import pytest

from bistrolake.operators import curation, history, merging
from bistrolake.operators.payloads import union_batches
from bistrolake.plans import maintenance, refresh
from bistrolake.plans.inputs import Inputs
from bistrolake.sources.schemas import RAW_LISTINGS
from bistrolake.sources.warehouse import Warehouse
from tests.builders import (
    add_file,
    at,
    categories,
    hours,
    payload,
    response,
    snapshot,
    write_tables,
)
from tests.support import (
    assert_rows,
    assert_results_equal,
    with_read_counter,
    final_plan,
)

LUNCH_HOURS = hours((0, "1100", "1400"))


def snapshots_with_hours(hours_by_id):
    return [
        snapshot(listing_id, business_hours=text)
        for listing_id, text in hours_by_id.items()
    ]


@pytest.fixture(scope="module")
def rebuilt(spark, awkward_dir):
    """Rebuild the dimension from the union of the raw history and the new runs."""
    inputs = Inputs(spark, awkward_dir)
    combined_raw = union_batches(inputs.raw, inputs.unloaded)
    return curation.dimension_from_raw(combined_raw, inputs.aliases).checkpoint()


def test_dimension_merge_matches_rebuild_and_is_idempotent(spark, awkward_dir, rebuilt):
    warehouse = Warehouse.open(spark)
    for _ in range(2):
        maintenance.merge_new_runs(spark, awkward_dir, warehouse.root)
        assert_results_equal(warehouse.dimension.read(), rebuilt)


def test_hours_merge_matches_rebuild_and_is_idempotent(spark, awkward_dir, rebuilt):
    warehouse = Warehouse.open(spark)
    assert not maintenance.merge_opening_hours(
        spark, awkward_dir, warehouse.root
    ).isEmpty()
    assert maintenance.merge_opening_hours(spark, awkward_dir, warehouse.root).isEmpty()
    assert_results_equal(warehouse.hours.read(), curation.build_hours(rebuilt))


def test_reconcile_reports_orphaned_and_missing_hours_and_repairs_table(
    spark, tmp_path
):
    lunch = (0, "1100", "1400")
    dinner = (0, "1800", "2200")
    old = {"closed": hours(lunch, lunch), "changed": hours(lunch), "silent": None}
    new = {
        "opened": hours(lunch, dinner, dinner),
        "changed": hours(dinner),
        "silent": None,
    }
    old, new = (
        Inputs(
            spark,
            write_tables(
                tmp_path / name, raw_listings=snapshots_with_hours(hours_by_id)
            ),
        ).dimension
        for name, hours_by_id in (("old", old), ("new", new))
    )
    warehouse = Warehouse.open(spark)
    warehouse.hours.overwrite(curation.build_hours(old))
    warehouse.dimension.overwrite(new)

    discrepancies = maintenance.reconcile_marts(spark, warehouse.root)
    assert_rows(
        discrepancies, [("closed", "orphan_hours", 2), ("opened", "missing_hours", 3)]
    )
    assert_results_equal(warehouse.hours.read(), curation.build_hours(new))
    assert maintenance.reconcile_marts(spark, warehouse.root).isEmpty()


def test_merge_prefers_incoming_row_on_tie_but_preserves_later_closure(spark, tmp_path):
    raw = [
        snapshot("tie", "2025-07-01T12:00"),
        snapshot("newer", "2025-08-01"),
        snapshot("closed later", "2025-08-01", is_closed=True),
        snapshot("unstamped", None),
    ]
    payloads = [
        *map(payload, ("tie", "newer", "closed later", "new")),
        {"id": "unstamped"},
    ]
    data_dir = write_tables(
        tmp_path, raw_listings=raw, search_pages=[response(payloads)]
    )
    expected = [
        ("tie", "update", "Fetched tie"),
        ("newer", "ignore", "Place newer"),
        ("closed later", "ignore", None),
        ("new", "insert", "Fetched new"),
        ("unstamped", "delete", None),
    ]
    actions = maintenance.merge_new_runs(spark, data_dir)
    assert_rows(actions.select("id", "action", "name"), expected)


def test_filter_stale_snapshots_scans_history_once(spark, tmp_path):
    earlier_tie = snapshot("tie")
    duplicate = snapshot("copied")
    existing_rows = [
        snapshot("older", "2024-01-01"),
        *[snapshot("newer", "2026-01-01")] * 2,
        snapshot("stamped"),
        snapshot("unstamped", None),
        snapshot("tie"),
        snapshot(None, "2026-01-01"),
        duplicate,
    ]
    incoming_rows = [
        earlier_tie,
        duplicate,
        *map(snapshot, ("older", "newer", "unknown", None)),
    ]
    incoming_rows += [snapshot("stamped", None), snapshot("unstamped", None)]
    raw, incoming = (
        Inputs(spark, write_tables(tmp_path / name, raw_listings=snapshots)).raw
        for name, snapshots in (("stored", existing_rows), ("arrived", incoming_rows))
    )
    raw, n_read = with_read_counter(raw)
    filtered = merging.filter_stale_snapshots(incoming, raw).select("id")
    assert_rows(
        filtered, [("copied",), ("older",), ("unknown",), ("unstamped",), (None,)]
    )
    assert n_read.value == len(existing_rows)
    assert "Exchange hashpartitioning" not in final_plan(filtered)
    assert merging.filter_stale_snapshots(incoming.limit(0), raw).isEmpty()
    assert_results_equal(
        merging.filter_stale_snapshots(incoming, raw.limit(0)), incoming
    )


def test_merge_does_not_deduplicate_new_batch_twice(spark, tmp_path, monkeypatch):
    raw = [snapshot("closed later", "2025-08-01", is_closed=True), snapshot("outdated")]
    names = ("closed later", "outdated", "new")
    payloads = [payload(name, business_hours=json.loads(LUNCH_HOURS)) for name in names]
    data_dir = write_tables(
        tmp_path, raw_listings=raw, search_pages=[response(payloads)]
    )
    ranked_ids = []

    def newest_snapshots_spy(snapshots):
        ranked_ids.extend(row.id for row in snapshots.collect())
        return curation.newest_snapshots(snapshots)

    monkeypatch.setattr(merging, "newest_snapshots", newest_snapshots_spy)
    changes = maintenance.merge_opening_hours(spark, data_dir)
    assert_rows(changes, [("outdated", 0, 1, 1, 0), ("new", 0, 1, 1, 0)])
    assert ranked_ids == ["closed later"]


def test_merge_after_full_refresh_uses_and_extends_raw_table(spark, tmp_path):
    closure_page = response([payload("a", is_closed=True)], fetched_at=at("2025-08-01"))
    late_page = response(
        [payload("a"), payload("b")], run_id=2, fetched_at=at("2025-07-01")
    )
    first_dir, second_dir = (
        write_tables(tmp_path / name, raw_listings=[snapshot("a")], search_pages=[page])
        for name, page in (("first", closure_page), ("second", late_page))
    )
    warehouse = Warehouse.open(spark)
    refresh.full_refresh(spark, first_dir, warehouse.root)
    actions = maintenance.merge_new_runs(spark, second_dir, warehouse.root)
    assert_rows(actions.select("id", "action"), [("a", "ignore"), ("b", "insert")])
    merged = warehouse.dimension.read()
    assert_results_equal(
        refresh.build_dimension(spark, second_dir, warehouse.root), merged
    )


def merge_into_marts(spark, data_dir, warehouse):
    """Merge a response log into both marts, check they agree, and return listing names by ID."""
    maintenance.merge_new_runs(spark, data_dir, warehouse.root)
    maintenance.merge_opening_hours(spark, data_dir, warehouse.root)
    assert_results_equal(
        warehouse.hours.read(), curation.build_hours(warehouse.dimension.read())
    )
    return {row.id: row.name for row in warehouse.dimension.read().collect()}


@pytest.mark.parametrize("order", [list, reversed])
def test_closed_listing_stays_deleted_regardless_of_merge_order(spark, tmp_path, order):
    payloads = [payload(name, business_hours=json.loads(LUNCH_HOURS)) for name in "ab"]
    pages = [
        response([payload("a", is_closed=True)], fetched_at=at("2025-07-20")),
        response(payloads, run_id=2, fetched_at=at("2025-07-01")),
    ]
    warehouse = Warehouse.open(spark)
    raw = snapshots_with_hours({"a": LUNCH_HOURS})
    for index, page in enumerate(order(pages)):
        data_dir = write_tables(
            tmp_path / str(index), raw_listings=raw, search_pages=[page]
        )
        merged = merge_into_marts(spark, data_dir, warehouse)
    assert merged == {"b": "Fetched b"}


def test_merge_handles_late_arriving_history_and_rows_dropped_on_retry(spark, tmp_path):
    payloads = [
        payload(name, business_hours=json.loads(LUNCH_HOURS))
        for name in ("old", "gone", "stays")
    ]
    pages = [response(payloads)]
    data_dir = write_tables(
        tmp_path, raw_listings=[snapshot("old")], search_pages=pages
    )
    warehouse = Warehouse.open(spark)
    assert len(merge_into_marts(spark, data_dir, warehouse)) == 3

    add_file(data_dir, "search_pages", [response(payloads[2:], attempt=2)])
    add_file(
        data_dir, "raw_listings", [snapshot(name, None) for name in ("late", "stays")]
    )
    expected = {"old": "Place old", "stays": "Fetched stays", "late": "Place late"}
    assert merge_into_marts(spark, data_dir, warehouse) == expected
    compacted = maintenance.compact_raw_history(spark, data_dir, warehouse.root)
    assert_rows(compacted.select("id"), [("old",), ("late",), ("stays",), ("stays",)])


def test_compaction_preserves_staged_rows_and_is_idempotent(spark, awkward_dir):
    warehouse = Warehouse.open(spark)
    inputs = Inputs(spark, awkward_dir)
    maintenance.compact_raw_history(spark, awkward_dir, warehouse.root)
    compacted = spark.read.parquet(warehouse.path("compacted_raw")).select(
        *RAW_LISTINGS
    )
    assert all("quarter_start=" in path for path in compacted.inputFiles())
    assert_results_equal(curation.stage_listings(compacted), inputs.staged)
    assert (
        history.compact_history(compacted).count()
        == compacted.count()
        < inputs.raw.count()
    )


def test_backfill_resumes_and_rebuilds_only_quarters_with_changed_inputs(
    spark, tmp_path, monkeypatch
):
    q1, q3 = date(2024, 1, 1), date(2024, 7, 1)
    raw = [snapshot("a", "2024-02-01"), snapshot("b", "2024-08-01")]
    data_dir = write_tables(tmp_path, raw_listings=raw)
    target = Warehouse.open(spark).root
    commit_folder = maintenance.commit_folder
    quarters_to_fail = [q3]
    committed_quarters = []

    def commit_or_fail(rows, folder, notes):
        quarter = date.fromisoformat(folder.rpartition("=")[2])
        if quarter in quarters_to_fail:
            rows.write.parquet(folder)
            raise InterruptedError(quarters_to_fail.pop())
        commit_folder(rows, folder, notes)
        committed_quarters.append(quarter)

    def assert_backfill(expected_quarters, expected, **options):
        committed_quarters.clear()
        metrics = maintenance.quarterly_backfill(spark, data_dir, target, **options)
        assert_rows(
            metrics.select("quarter_start", "city", "n_restaurants", "n_carried"),
            expected,
        )
        assert sorted(committed_quarters) == expected_quarters

    monkeypatch.setattr(maintenance, "commit_folder", commit_or_fail)
    with pytest.raises(InterruptedError):
        maintenance.quarterly_backfill(spark, data_dir, target)
    assert_backfill([q3], [(q1, "Marlow", 1, 0), (q3, "Marlow", 2, 1)])
    assert_backfill([q1], [(q1, "Marlow", 1, 0), (q3, "Marlow", 2, 1)], redo=[q1])
    add_file(data_dir, "raw_listings", [snapshot("late", "2024-03-01")])
    assert_backfill([q1, q3], [(q1, "Marlow", 2, 0), (q3, "Marlow", 3, 2)])
    add_file(data_dir, "raw_listings", [snapshot("later", "2024-09-01")])
    assert_backfill([q3], [(q1, "Marlow", 2, 0), (q3, "Marlow", 4, 2)])
    add_file(
        data_dir, "city_aliases", [{"raw_city": "Marlow", "canonical_city": "Elm"}]
    )
    assert_backfill([q1, q3], [(q1, "Elm", 2, 0), (q3, "Elm", 4, 2)])


def test_missing_fields_are_forward_filled_independently(spark, tmp_path):
    raw = [
        snapshot(
            "a",
            None,
            price="$",
            latitude=1.0,
            longitude=2.0,
            categories=categories("Old"),
        ),
        snapshot("a", "2024-01-01", latitude=3.0, address1="1 Elm Row", is_closed=True),
        *[
            snapshot(
                "a", "2025-01-01", name="", city=None, address1="?", categories="[]"
            )
        ]
        * 2,
    ]
    actual = maintenance.fill_gaps_from_history(
        spark, write_tables(tmp_path, raw_listings=raw)
    )
    columns = (
        "name",
        "price",
        "categories",
        "latitude",
        "address1",
        "is_closed",
        "filled",
    )
    filled_fields = ["price", "categories", "coordinates", "location"]
    expected = ("", "$", categories("Old"), 1.0, "1 Elm Row", False, filled_fields)
    assert_rows(actual.select(*columns), [expected])
