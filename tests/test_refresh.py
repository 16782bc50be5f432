"""Tests for warehouse state after successful, failed and interrupted refreshes."""

import json
from functools import partial

import pytest

from bistrolake.operators.quality import has_passed
from bistrolake.plans import cities, quality, refresh, stages
from bistrolake.plans.inputs import Inputs
from bistrolake.sources import files, seeds
from bistrolake.sources.schemas import RAW_LISTINGS
from bistrolake.sources.warehouse import Warehouse
from tests.builders import add_file, hours, payload, response, snapshot, write_tables
from tests.support import assert_rows, assert_results_equal, read_report

LUNCH_HOURS = hours((0, "1100", "1400", False))


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "input",
        raw_listings=[
            snapshot("stays", business_hours=LUNCH_HOURS, city="Odd"),
            snapshot("closes"),
        ],
        search_pages=[
            response([payload("closes", is_closed=True), payload("opens")], run_id=1),
            response([payload("lost")], run_id=2),
            response(run_id=2, quadrant=1, http_status=500),
            response([payload("refused"), payload(None)], run_id=3),
        ],
        known_cities=[{"city": "Marlow"}, {"city": ""}],
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.open(spark, str(tmp_path / "warehouse"))


def assert_refreshed(warehouse):
    expected_raw = [("stays", None), ("closes", None), ("closes", 1), ("opens", 1)]
    assert_rows(warehouse.raw.read().select("id", "run_id"), expected_raw)
    assert_rows(warehouse.dimension.read().select("id"), [("stays",), ("opens",)])
    assert_rows(warehouse.hours.read(), [("stays", 0, "Monday", 39_600, 50_400, False)])


def test_refresh_passes_with_warning_then_fails_on_invalid_rating(
    spark, data_dir, warehouse
):
    report = refresh.full_refresh(spark, data_dir, warehouse.root)
    assert_rows(report.groupBy("status").count(), [("pass", 13), ("warn", 1)])
    assert read_report(warehouse.root, "refresh")["outcome"] == "succeeded"
    assert_refreshed(warehouse)
    expected_run_log = [
        (1, "accepted", None),
        (2, "failed", "error at offset 0 of anchor 1, quadrant 1"),
        (3, "rejected", "listings without id: 1"),
    ]
    assert_rows(warehouse.run_log.read().drop("n_fetched"), expected_run_log)

    add_file(
        data_dir,
        "search_pages",
        [response([payload("inflated", rating=9.0)], run_id=4)],
    )
    add_file(data_dir, "known_cities", [{"city": "Odd"}])
    report = refresh.full_refresh(spark, data_dir, warehouse.root)
    assert report.count() == 3 and not has_passed(report)
    outcome = read_report(warehouse.root, "refresh")
    assert outcome == {"outcome": "failed", "last_stage": "raw_checks"}
    assert warehouse.raw.read().orderBy("ingest_seq").tail(1)[0].id == "inflated"
    assert warehouse.raw.read().select("ingest_seq").distinct().count() == 5
    assert warehouse.dimension.read().count() == 2
    assert_rows(
        spark.read.parquet(warehouse.path("known_cities")), [("Marlow",), ("",)]
    )


def test_refresh_recovers_from_interruption_before_each_commit(
    spark, data_dir, warehouse, monkeypatch
):
    failure_points = [
        "raw_listings/load=0",
        "raw_listings/load=1",
        "restaurants/",
        "opening_hours/",
    ]
    write_text = files.write_text

    def fail_before_commit(session, path, text=""):
        if failure_points and failure_points[0] in path:
            raise InterruptedError(failure_points.pop(0))
        write_text(session, path, text)

    monkeypatch.setattr(files, "write_text", fail_before_commit)
    while failure_points:
        with pytest.raises(InterruptedError):
            refresh.full_refresh(spark, data_dir, warehouse.root)
        assert read_report(warehouse.root, "refresh")["outcome"] == "unfinished"
    assert has_passed(refresh.full_refresh(spark, data_dir, warehouse.root))
    assert_refreshed(warehouse)


def test_mart_checks_validate_published_tables_without_modifying_them(
    spark, data_dir, warehouse
):
    refresh.rebuild_marts(spark, data_dir, warehouse.root)
    assert (
        spark.table(stages.STAGED_VIEW).count()
        == spark.table(stages.MAPPED_VIEW).count()
        == 2
    )
    warehouse.dimension.overwrite(warehouse.dimension.read().filter("id != 'stays'"))

    report = quality.mart_quality_tests(spark, data_dir, warehouse.root)
    assert_rows(
        report.filter("status != 'pass'").select("check_name"), [("foreign_key",)]
    )
    assert read_report(warehouse.root, "mart_checks") == {"verdict": "failed"}
    violations = quality.mart_test_failures(spark, data_dir, warehouse.root)
    assert_rows(
        violations, [("hours", "foreign_key", "restaurant_id", "stays", "error", 1)]
    )


def test_load_preserves_unknown_nested_keys_and_fills_missing_arrays(spark, tmp_path):
    categories = [
        {"title": 'Cr\u00eape "🍜"', "alias": None, "extra": {"deep": [1.25, 10**20]}}
    ]
    full_payload = payload(
        "full",
        categories=categories,
        business_hours=json.loads(LUNCH_HOURS),
        coordinates={"latitude": 34.0512345678901},
        transactions=["pickup"],
        phone="dropped",
    )
    data_dir = write_tables(
        tmp_path, search_pages=[response([full_payload, {"id": "bare"}])]
    )
    first, second = (
        refresh.load_raw_listings(spark, data_dir).orderBy("fetch_order").collect()
    )
    assert json.loads(first.categories) == categories
    assert json.loads(first.business_hours) == json.loads(LUNCH_HOURS)
    assert (first.latitude, first.longitude, first.city) == (
        34.0512345678901,
        None,
        "Marlow",
    )
    assert (second.categories, second.business_hours, second.transactions) == (
        "[]",
        "[]",
        [],
    )
    assert (second.name, second.is_closed, second.address1) == (None, None, None)


def test_lookups_round_trip_through_csv(spark, tmp_path, warehouse):
    values = [" pad ", " ", "a,b", 'say "hi"', '""', "two\nlines", "cr\r\nlf\r"]
    values += ["\\", "#", "Élm", "city"]
    aliases = [{"raw_city": value, "canonical_city": value} for value in values]
    aliases += [{"raw_city": "x", "canonical_city": ""}] * 2 + [{"raw_city": ""}, {}]
    known_cities = [{"city": value} for value in [*values, "", None]]
    data_dir = write_tables(
        tmp_path / "input", city_aliases=aliases, known_cities=known_cities
    )
    expected = [
        *(("city_aliases", value, value, 1) for value in values),
        *(("known_cities", value, None, 1) for value in values),
        ("city_aliases", "x", None, 2),
    ]
    inputs = Inputs(spark, data_dir)
    csv_dir = str(tmp_path / "csv")
    seeds.write_lookups(inputs.aliases, inputs.known_cities, csv_dir)
    for _ in range(2):
        assert_rows(refresh.load_city_lookups(spark, csv_dir, warehouse.root), expected)


def test_quarantine_splits_history_losslessly_and_raw_checks_pass(
    spark, tmp_path, warehouse
):
    ratings = [0.0, 5.0, None, 5.1, float("nan")]
    raw = [snapshot(str(n), rating=rating) for n, rating in enumerate(ratings)] * 2
    data_dir = write_tables(tmp_path / "input", raw_listings=raw)
    failed_checks = quality.raw_quality_scan(spark, data_dir).filter("status = 'fail'")
    assert_rows(
        failed_checks.select("check_name", "observed"), [("invalid_percent", 40.0)]
    )

    summary = quality.quarantine_raw_rows(spark, data_dir, warehouse.root)
    assert_rows(
        summary.drop("ingest_seq"), [("3", ["rating"], 2), ("4", ["rating"], 2)]
    )
    valid_df = warehouse.raw.read(RAW_LISTINGS)
    invalid_df = warehouse.raw.quarantined().drop("faults")
    assert_results_equal(
        valid_df.union(invalid_df),
        spark.read.parquet(f"{data_dir}/raw_listings.parquet"),
    )
    assert stages.check_raw(warehouse, valid_df)[1]


def test_quarantine_unblocks_refresh_and_invalid_row_is_not_reloaded(
    spark, data_dir, warehouse
):
    payloads = [payload("inflated", rating=7.5), payload("sound")]
    add_file(data_dir, "search_pages", [response(payloads, run_id=4)])
    assert not has_passed(refresh.full_refresh(spark, data_dir, warehouse.root))
    for _ in range(2):
        summary = quality.quarantine_raw_rows(spark, data_dir, warehouse.root)
        assert_rows(summary.drop("ingest_seq"), [("inflated", ["rating"], 1)])
    assert has_passed(refresh.full_refresh(spark, data_dir, warehouse.root))
    assert_rows(
        warehouse.dimension.read().select("id"), [("stays",), ("opens",), ("sound",)]
    )


def test_incremental_load_of_late_data_matches_full_load(spark, data_dir, warehouse):
    add_file(data_dir, "search_pages", [response(2, run_id=run) for run in (4, 5, 6)])
    unchanged_run = refresh.load_raw_listings(spark, data_dir, warehouse.root).filter(
        "run_id = 6"
    )
    late_responses = [
        response(4, run_id=1, quadrant=1),
        response(1, run_id=2, quadrant=1, attempt=2),
        response(3, run_id=4, attempt=2),
        response(run_id=5, quadrant=1, http_status=500),
    ]
    add_file(data_dir, "search_pages", late_responses)
    add_file(data_dir, "raw_listings", [snapshot("late")] * 2)

    fresh_warehouse = Warehouse.open(spark)
    for target in (fresh_warehouse, warehouse, warehouse):
        refresh.load_raw_listings(spark, data_dir, target.root)
    raw_df = warehouse.raw.read()
    assert_results_equal(
        raw_df.drop("ingest_seq"), fresh_warehouse.raw.read().drop("ingest_seq")
    )
    assert_results_equal(raw_df.filter("run_id = 6"), unchanged_run)
    counts = [(1, 6), (2, 2), (4, 3), (6, 2)]
    assert_rows(raw_df.groupBy("run_id").count(), [(None, 4), *counts])
    assert_rows(
        warehouse.run_log.read().filter("cause IS NULL")["run_id", "n_fetched"], counts
    )


def test_rejects_log_with_only_late_responses_for_a_run(
    spark, data_dir, warehouse, tmp_path
):
    refresh.load_raw_listings(spark, data_dir, warehouse.root)
    late_data_dir = write_tables(
        tmp_path / "late", search_pages=[response(4, run_id=1, quadrant=1)]
    )
    with pytest.raises(ValueError, match="Run 1 has changed"):
        refresh.load_raw_listings(spark, late_data_dir, warehouse.root)
    assert warehouse.raw.read().filter("run_id = 1").count() == 2


def test_lookup_edits_propagate_to_marts_and_persist(
    spark, data_dir, warehouse, tmp_path
):
    add_file(data_dir, "raw_listings", [snapshot("typo", city="Marlo")])
    alias_file = tmp_path / "csv" / seeds.ALIAS_FILE
    inputs = Inputs(spark, data_dir)
    seeds.write_lookups(inputs.aliases, inputs.known_cities, str(alias_file.parent))
    csv_dir = str(alias_file.parent)
    apply_edits = partial(
        cities.apply_lookup_edits, spark, data_dir, csv_dir, warehouse.root
    )
    assert_rows(
        apply_edits(),
        [
            ("Marlo", 1, 0, "Marlow", False),
            ("Marlow", 1, 2, None, False),
            ("Odd", 1, 1, None, True),
        ],
    )
    assert read_report(warehouse.root, "mart_checks") == {"verdict": "passed"}
    apply_edits()
    assert alias_file.read_text() == 'raw_city,canonical_city\n"Marlo","Marlow"\n'

    alias_file.write_text(alias_file.read_text() + "Odd,Marlow")
    refresh.rebuild_marts(spark, data_dir, warehouse.root)
    assert_rows(warehouse.dimension.read().groupBy("city").count(), [("Marlow", 3)])
    report = refresh.full_refresh(spark, data_dir, warehouse.root)
    assert_rows(report.groupBy("status").count(), [("pass", 14)])
