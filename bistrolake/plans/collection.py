"""Jobs that plan collection runs and parse and validate their response logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import flatten

from bistrolake.operators import cells, gates, overlap, paging, payloads
from bistrolake.plans.inputs import Inputs
from bistrolake.sources.scratch import materialize
from bistrolake.sources.warehouse import Warehouse


def plan_search_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each neighborhood circle into four search cells, numbered in collection order."""
    return cells.number_cells(cells.search_cells(Inputs(spark, data_dir).anchors))


def plan_page_requests(
    spark: SparkSession, data_dir: str, term: str = cells.SEARCH_TERM
) -> DataFrame:
    """List the page requests for the next collection run and flag those likely to be rejected."""
    inputs = Inputs(spark, data_dir)
    return cells.plan_next_collection(
        inputs.anchors, paging.replay_paging(inputs.pages), term
    )


def parse_search_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse successful responses into typed listings and publish the unparseable responses."""
    responses = materialize(payloads.read_search_pages(Inputs(spark, data_dir).pages))
    unparseable = payloads.unreadable_responses(responses)
    Warehouse.open(spark, target).publish("unreadable_responses", unparseable)
    return payloads.extract_typed_listings(responses)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and value types in source payloads, whether or not they are loaded."""
    return payloads.detect_schema_drift(Inputs(spark, data_dir).pages)


def cell_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pagination stop reason, result counts and offset limit for each search cell."""
    return paging.cell_yield(paging.replay_paging(Inputs(spark, data_dir).pages))


def run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's fetched and distinct listing counts, and whether it can be loaded."""
    return overlap.summarize_run_overlap(
        paging.replay_paging(Inputs(spark, data_dir).pages, ["id"])
    )


def resume_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells and offsets that failed runs still have to fetch."""
    inputs = Inputs(spark, data_dir)
    return cells.resume_points(inputs.anchors, paging.replay_paging(inputs.pages))


def fetched_run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the raw quality gate per run before loading, as a loaded bad run blocks refreshes."""
    replayed = paging.replay_paging(Inputs(spark, data_dir).pages, ["id", "rating"])
    counts = replayed.select(
        "run_id", *gates.violation_counts(flatten("kept_pages.listings"))
    )
    return gates.validate_fetches(counts, by="run_id")


def overlapping_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in returned restaurants between each pair of cells in a run."""
    return overlap.find_overlapping_cells(
        paging.replay_paging(Inputs(spark, data_dir).pages, ["id"])
    )


def prune_search_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of cells covering all restaurants in each run, to save request quota."""
    return overlap.select_covering_cells(
        paging.replay_paging(Inputs(spark, data_dir).pages, ["id"])
    )
