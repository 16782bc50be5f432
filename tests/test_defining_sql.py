"""Tests comparing each job's output with its brute-force reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from bistrolake import catalog
from bistrolake.plans import steps
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, session_with

JOBS = catalog.jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in catalog.sql_sources()]
STANDALONE_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__ != steps.__name__
    if inspect.signature(job).parameters.keys() & {"data_dir", "csv_dir"}
    == {"data_dir"}
]


def start_jobs(request, spark, data_dir, settings):
    """Run a test class's selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name):
        return JOBS[name](session_with(spark, settings), data_dir).toArrow()

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_job, name)
        for name in (item.callspec.id for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


class TestOnTheSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, sample_dir):
        yield from start_jobs(request, spark, sample_dir, {})

    @pytest.mark.parametrize(
        "name", [name for name in STANDALONE_JOBS if name in JOBS_WITH_SQL]
    )
    def test_job_matches_reference_sql(self, results, sample_dir, name):
        assert_matches_sql(
            results[name].result(), catalog.defining_sql(name), sample_dir
        )


class TestOnAwkwardRows:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, awkward_dir):
        yield from start_jobs(request, spark, awkward_dir, LARGE_INPUT_CONF)

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_reference_sql(self, results, awkward_dir, name):
        assert results[name].result().num_rows > 0
        assert_matches_sql(
            results[name].result(), catalog.defining_sql(name), awkward_dir
        )


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, empty_dir):
        yield from start_jobs(request, spark, empty_dir, {})

    @pytest.mark.parametrize("name", STANDALONE_JOBS)
    def test_job_handles_empty_input(self, results, empty_dir, name):
        if name in JOBS_WITH_SQL:
            assert_matches_sql(
                results[name].result(), catalog.defining_sql(name), empty_dir
            )
        else:
            assert results[name].result().num_rows == 0
