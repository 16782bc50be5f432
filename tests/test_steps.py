"""Tests for individual rules with hand-written expectations. The malformed body is synthetic."""

import pytest

from bistrolake.plans import collection, quality, refresh, steps
from tests.builders import response, snapshot, write_tables
from tests.support import assert_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    raw = [
        snapshot(None),
        snapshot(None),
        snapshot(""),
        snapshot("best", review_count=99),
    ]
    pages = [response(body='{"businesses": []},"x":1')]
    return write_tables(
        tmp_path_factory.mktemp("steps"), raw_listings=raw, search_pages=pages
    )


@pytest.mark.parametrize(
    "job", [steps.drop_null_keys, steps.latest_per_key, refresh.stage_listings]
)
def test_rows_with_null_id_are_not_staged(spark, data_dir, job):
    assert_rows(job(spark, data_dir).select("id"), [("",), ("best",)])


@pytest.mark.parametrize("job", [steps.check_missing_count, quality.raw_quality_scan])
def test_rows_with_null_id_fail_raw_checks(spark, data_dir, job):
    failed_checks = job(spark, data_dir).filter("status = 'fail'")
    assert_rows(
        failed_checks.select("check_name", "observed"), [("missing_count", 2.0)]
    )


@pytest.mark.parametrize(
    ("position", "ids"),
    [(0, ["best"]), (1, [""]), (2, []), (-1, []), (10**12, []), (10**40, [])],
)
def test_out_of_range_position_returns_no_rows(spark, data_dir, position, ids):
    result = steps.listing_at_position(spark, data_dir, position)
    assert [row.id for row in result.collect()] == ids


def test_json_body_with_trailing_text_is_an_error(spark, data_dir):
    assert_rows(collection.cell_yield(spark, data_dir).select("outcome"), [("error",)])
