"""Tests that the search page is served from the most recently published marts."""

import json
from pathlib import Path

import pytest

from bistrolake.plans import refresh, search
from bistrolake.sources.warehouse import Warehouse
from tests.builders import (
    add_file,
    at,
    hours,
    payload,
    response,
    snapshot,
    write_tables,
)
from tests.support import assert_rows, plan_metric, rows

NEW_LISTING = payload(
    "new",
    location={"city": "Elm"},
    coordinates={"latitude": 1.0, "longitude": 2.0},
    business_hours=json.loads(hours((0, "1800", "2200"))),
)
PAGE_INPUTS = {
    "saved_searches": [
        {"search_id": 1, "day_name": "Monday", "selected_row": 0},
        {"search_id": 2, "cities": ["Nowhere"], "selected_row": 0},
    ],
    "locate_requests": [
        {"request_id": 1, "requested_at": at("2025-07-02"), "listing_id": "new"}
    ],
}


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Return a directory with only `PAGE_INPUTS` and a warehouse root with `NEW_LISTING` loaded."""
    base_dir = tmp_path_factory.mktemp("serving")
    target = Warehouse.open(spark).root
    tables = {
        "raw_listings": [snapshot("old")],
        "search_pages": [response([NEW_LISTING])],
    }
    source = write_tables(base_dir / "a", **tables)
    refresh.full_refresh(spark, source, target)
    return write_tables(base_dir / "b", **PAGE_INPUTS), target


@pytest.mark.parametrize(
    ("job", "column", "value"),
    [
        (search.rank_by_popularity, "id", "new"),
        (search.facet_options, "facet_value", "Elm"),
        (search.saved_search_results, "id", "new"),
        (search.saved_search_kpis, "subtitle", "1 restaurants (of 2 total)"),
        (search.saved_search_facet_counts, "facet_value", "Elm"),
        (search.selected_listings, "id", "new"),
        (search.locate_listings, "name", "Fetched new"),
        (search.map_markers, "id", "new"),
        (search.map_clusters, "top_id", "new"),
    ],
)
def test_job_output_includes_listing_loaded_by_refresh(
    spark, refreshed, job, column, value
):
    assert (value,) in rows(job(spark, *refreshed).select(column))


def test_explicit_filter_disables_all_featured_search_defaults(spark, refreshed):
    assert search.search_restaurants(spark, *refreshed).isEmpty()
    assert_rows(
        search.search_restaurants(spark, *refreshed, cities=["Elm"])[["id"]], [("new",)]
    )
    assert search.search_restaurants(spark, *refreshed, cities=[]).count() == 2


def test_dashboard_serves_latest_successful_refresh(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_listings=[snapshot("old")], **PAGE_INPUTS)
    target = str(tmp_path / "warehouse")

    def get_metrics(**options):
        dashboard = search.serve_dashboard(spark, data_dir, target, **options)
        return dashboard[
            "search_id", "n_matches", "n_total", "n_markers", "selected_id", "n_choices"
        ]

    add_file(data_dir, "search_pages", [response([NEW_LISTING])])
    assert_rows(
        get_metrics(skip_refresh=True), [(1, 0, 1, 0, None, 1), (2, 0, 1, 0, None, 1)]
    )
    expected_after_refresh = [(1, 1, 2, 1, "new", 2), (2, 0, 2, 0, None, 2)]
    assert_rows(get_metrics(), expected_after_refresh)
    add_file(
        data_dir,
        "search_pages",
        [response([payload("inflated", rating=9.0)], run_id=2)],
    )
    assert_rows(get_metrics(), expected_after_refresh)

    page_dir = Path(target, "page")
    outputs = {path.name: spark.read.parquet(str(path)) for path in page_dir.iterdir()}
    assert_rows(
        outputs["choices"]["facet_value", "sort_pos"], [("Elm", 0), ("Marlow", 1)]
    )
    assert_rows(
        outputs["results"]["search_id", "row_pos", "name"], [(1, 0, "Fetched new")]
    )
    assert_rows(
        outputs["markers"]["search_id", "latitude", "longitude"], [(1, 1.0, 2.0)]
    )


def test_restaurant_matching_many_searches_is_shuffled_once(shuffling_spark, tmp_path):
    raw = [snapshot(f"{n:02}", name="x" * 5000) for n in range(20)]
    searches = [{"search_id": n} for n in range(30)]
    data_dir = write_tables(tmp_path, raw_listings=raw, saved_searches=searches)
    result = search.saved_search_results(shuffling_spark, data_dir)
    assert sum(plan_metric(result, "Exchange", "dataSize")) < 3 * 20 * 5000
    expected = [(search_id, n, f"{n:02}") for search_id in range(30) for n in range(20)]
    assert_rows(result["search_id", "row_pos", "id"], expected)
