"""Streaming jobs that ingest and monitor search responses as the collectors log them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, window

from bistrolake.functions.dates import utc_hour
from bistrolake.operators import extraction, gates, merging, payloads
from bistrolake.operators.payloads import HTTP_OFFSET_REFUSED, HTTP_OK, HTTP_THROTTLED
from bistrolake.plans import stages
from bistrolake.plans.inputs import Inputs
from bistrolake.sources.readers import stream_input
from bistrolake.sources.schemas import (
    LANDED_LISTINGS,
    LOADED_PAYLOAD,
    STORED_LISTINGS,
    payload_fields,
)
from bistrolake.sources.sinks import commit_folder, read_committed
from bistrolake.sources.warehouse import Warehouse
from bistrolake.streaming.runner import (
    deduplicate_stream,
    materialize_aggregate,
    run_stream,
)


def stream_land_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append incoming listings to the raw table, quarantining those that fail the raw quality gate.

    Batch loads use the same table, so the next rebuild or merge propagates the rows to the marts.
    """
    warehouse = Warehouse.open(spark, target)
    _ingest_responses(warehouse, data_dir, then=lambda: None)
    tables = {
        "raw": warehouse.raw.read(LANDED_LISTINGS).filter("response_id IS NOT NULL"),
        "quarantine": read_committed(
            spark, warehouse.path("landed_quarantine"), LANDED_LISTINGS
        ),
    }
    response_id, page_pos, *listing_columns = LANDED_LISTINGS
    raw, quarantine = (
        df.selectExpr(
            response_id, page_pos, f"'{name}' AS destination", *listing_columns
        )
        for name, df in tables.items()
    )
    return raw.union(quarantine)


def stream_pages_to_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest incoming listings into the raw table and merge each batch into both marts.

    History is imported and the marts are built first if missing. The final state always matches a
    full rebuild. Returns a per-listing summary of the stored tables.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    warehouse.raw.import_history(inputs.raw)
    stages.get_or_build_marts(warehouse, inputs)
    aliases, _ = stages.resolve_lookups(warehouse, inputs)
    merge = partial(stages.merge_into_marts, warehouse, aliases)
    merge()
    _ingest_responses(warehouse, data_dir, then=merge)
    tables = (
        warehouse.raw.read(STORED_LISTINGS),
        warehouse.dimension.read(),
        warehouse.hours.read(),
    )
    return merging.summarize_listing_rows(*tables)


def _ingest_responses(
    warehouse: Warehouse, data_dir: str, then: Callable[[], None]
) -> None:
    """Write listings and unparseable responses, invoking the `then` callback after each batch."""
    is_invalid = gates.would_fail_raw_gate(col("id"), col("rating"))

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        first_seq = warehouse.raw.next_ingest_seq()
        listings = extraction.build_landed_rows(responses, first_seq)
        rejected = {
            "landed_quarantine": extraction.extract_landed_listings(responses).filter(
                is_invalid
            ),
            "landed_unreadable": payloads.unreadable_responses(responses),
        }
        for name, df in rejected.items():
            commit_folder(df, f"{warehouse.path(name)}/batch={batch_id}")
        warehouse.raw.append_batch(listings.filter(~is_invalid), batch_id, first_seq)
        then()

    successful = payloads.filter_successful_responses(
        stream_input(warehouse.spark, data_dir, "search_pages")
    )
    parsed = payloads.parse_responses(
        successful.dropDuplicates(["response_id"]), LOADED_PAYLOAD
    )
    run_stream(warehouse, "landing", parsed, process_batch)


def stream_fetch_quality(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the raw quality gate per hour, updating past hours when responses arrive late."""
    pages = stream_input(spark, data_dir, "search_pages")
    counts = payloads.parse_responses(pages, payload_fields("id", "rating")).select(
        "response_id",
        utc_hour(col("fetched_at")).alias("hour_start"),
        *gates.violation_counts(col("listings")),
    )
    deduplicated = deduplicate_stream(counts, "response_id").filter("n_rows > 0")
    hourly = gates.validate_fetches(deduplicated, by="hour_start")
    return materialize_aggregate(
        Warehouse.open(spark, target), "fetch_quality", hourly, "hour_start"
    )


def stream_request_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count responses by outcome in ten-minute windows that slide every five minutes."""
    pages = stream_input(spark, data_dir, "search_pages")
    responses = pages.select("response_id", "fetched_at", "http_status", "attempt")
    expected_codes = {
        "n_ok": HTTP_OK,
        "n_refused": HTTP_OFFSET_REFUSED,
        "n_throttled": HTTP_THROTTLED,
    }
    status = col("http_status")
    counts = (
        deduplicate_stream(responses, "response_id")
        .groupBy(
            window("fetched_at", "10 minutes", "5 minutes").start.alias("window_start")
        )
        .agg(
            expr("count(*) AS n_responses"),
            *(
                count_if(status == code).alias(name)
                for name, code in expected_codes.items()
            ),
            count_if(status.isNull() | ~status.isin(*expected_codes.values())).alias(
                "n_failed"
            ),
            expr("count_if(attempt > 1) AS n_retries"),
        )
    )
    return materialize_aggregate(
        Warehouse.open(spark, target), "request_health", counts, "window_start"
    )
