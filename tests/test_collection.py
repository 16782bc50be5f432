"""Tests for search cells, pagination and the offset cap, using hand-computed scenarios."""

import random

import pytest

from bistrolake import catalog
from bistrolake.operators import overlap, paging
from bistrolake.plans import collection
from bistrolake.plans.inputs import Inputs
from tests.builders import anchor, payload, response, write_tables
from tests.support import assert_matches_sql, assert_rows, haversine_m


def full_pages(n_pages, **cell_fields):
    return [
        response(50, page_offset=50 * page, **cell_fields) for page in range(n_pages)
    ]


def test_anchor_splits_into_four_half_radius_cells(spark, tmp_path):
    anchors = [anchor(anchor_id, 34.0, -118.0, radius_m=3001) for anchor_id in (2, 1)]
    data_dir = write_tables(tmp_path, anchors=anchors)
    cells = collection.plan_search_cells(spark, data_dir).orderBy("cell_seq").collect()
    assert [(c.anchor_id, c.quadrant) for c in cells] == [
        (n, q) for n in (1, 2) for q in range(4)
    ]
    assert {cell.radius_m for cell in cells} == {1500}
    north_east, north_west, south_east, _ = (
        (c.latitude, c.longitude) for c in cells[:4]
    )
    assert north_east[0] > 34 > south_east[0] and north_east[1] > -118 > north_west[1]
    assert haversine_m(north_east, north_west) == pytest.approx(3000, rel=0.01)


def test_rejected_offset_caps_only_later_cells_in_same_run(spark, tmp_path):
    pages = [
        *full_pages(4),
        response(page_offset=200, http_status=400),
        *full_pages(5, quadrant=1),
        response(quadrant=1, page_offset=250, http_status=400),
        response(quadrant=2, http_status=400),
        response(7, quadrant=3),
        *full_pages(21, run_id=2),
    ]
    cells = collection.cell_yield(spark, write_tables(tmp_path, search_pages=pages))
    expected = [
        (1, 0, 950, "refused", 4, 200, 150),
        (1, 1, 150, "capped", 4, 200, None),
        (1, 2, 150, "refused", 0, 0, -50),
        (1, 3, -50, "capped", 0, 0, None),
        (2, 0, 950, "capped", 20, 1000, None),
    ]
    assert_rows(cells.drop("anchor_id"), expected)


def test_retry_recovers_page_and_failed_run_resumes_after_successful_pages(
    spark, tmp_path
):
    pages = [
        response(http_status=429),
        response(3, attempt=2),
        *full_pages(2, quadrant=1),
        response(quadrant=1, page_offset=100, http_status=503),
        *full_pages(1, quadrant=2),
        response(4, quadrant=2, page_offset=100),
    ]
    data_dir = write_tables(
        tmp_path, search_pages=pages, anchors=[anchor(1, 34.0, -118.0)]
    )
    resume_points = collection.resume_collection(spark, data_dir).drop(
        "run_id", "anchor_id", "max_offset"
    )
    assert_rows(
        resume_points, [(1, "error", 100), (2, "missing", 50), (3, "not_started", 0)]
    )


def test_unparseable_responses_are_recorded_once(spark, tmp_path):
    # The JSON body is intentionally truncated.
    truncated = response(body='{"businesses": [{"id": "a"}, ')
    pages = [
        truncated,
        truncated,
        response(2),
        response(body="{}"),
        response(http_status=500, body=""),
    ]
    target = tmp_path / "warehouse"
    data_dir = write_tables(tmp_path, search_pages=pages)
    assert collection.parse_search_pages(spark, data_dir, str(target)).count() == 2
    unparseable = spark.read.parquet(str(target / "unreadable_responses"))
    assert_rows(unparseable.select("response_id"), [(truncated["response_id"],)])


def test_parallel_set_cover_matches_greedy_on_large_runs(spark, tmp_path):
    rng = random.Random(7)

    def make_cell_response(run_id, cell_no):
        nearby_ids = [
            str(cell_no * 2 + rng.randint(0, 9)) for _ in range(rng.randint(0, 7))
        ]
        listings = map(payload, ["promoted", *nearby_ids])
        return response(
            listings, run_id=run_id, anchor_id=cell_no // 4, quadrant=cell_no % 4
        )

    pages = [
        make_cell_response(run_id, cell_no)
        for run_id, n_cells in ((1, 60), (2, 5))
        for cell_no in range(n_cells)
    ]
    data_dir = write_tables(tmp_path, search_pages=pages)
    cells = paging.replay_paging(Inputs(spark, data_dir).pages, ["id"])
    selected_cells = overlap.select_covering_cells(cells, final_cells=8)
    assert_matches_sql(
        selected_cells, catalog.defining_sql("prune_search_cells"), data_dir
    )
