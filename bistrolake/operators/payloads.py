"""Parse logged search responses and flatten their listings to the raw schema."""

from datetime import datetime
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    when,
)

from bistrolake.functions.arrays import evaluate_once
from bistrolake.functions.json_text import nested_to_json, parse_json
from bistrolake.sources.schemas import (
    ADDRESS,
    COORDINATES,
    LOADED_PAYLOAD,
    RAW_LISTINGS,
    Fields,
    payload_fields,
    to_struct_type,
)

HTTP_OK = 200
HTTP_OFFSET_REFUSED = 400
HTTP_THROTTLED = 429

# Payload fields used by `extract_typed_listings`.
TYPED_PAYLOAD = payload_fields(
    "id",
    "name",
    "rating",
    "review_count",
    "price",
    "is_closed",
    "coordinates",
    "location",
    "transactions",
    "categories",
    "url",
    "phone",
    "distance",
)


@cache
def body_listings(element_type: str) -> Column:
    """Parse the `businesses` array from the `body` column.

    Returns null if the body is not a valid JSON object, or an empty array if it has no such array.
    """
    parsed = parse_json(col("body"), f"struct<businesses:array<{element_type}>>")
    return evaluate_once(
        parsed,
        lambda body: when(body.isNotNull(), coalesce(body["businesses"], array())),
    )


def filter_successful_responses(pages: DataFrame) -> DataFrame:
    """Keep only HTTP 200 responses."""
    return pages.filter(f"http_status = {HTTP_OK}")


def parse_bodies(responses: DataFrame, fields: Fields) -> DataFrame:
    """Replace `body` with a parsed `listings` column, which is null if parsing fails."""
    return responses.withColumn("listings", body_listings(to_struct_type(fields))).drop(
        "body"
    )


def parse_responses(pages: DataFrame, fields: Fields) -> DataFrame:
    """Parse the bodies of successful responses."""
    return parse_bodies(filter_successful_responses(pages), fields)


def read_search_pages(pages: DataFrame, fields: Fields = TYPED_PAYLOAD) -> DataFrame:
    """Parse successful responses and deduplicate by id. Only parsed fields are shuffled."""
    return parse_responses(pages, fields).dropDuplicates(["response_id"])


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Return the responses whose body failed to parse, with their request metadata."""
    return responses.filter("listings IS NULL").drop("listings")


def explode_listings(responses: DataFrame) -> DataFrame:
    """Explode parsed responses to one row per `listing`, with a zero-based `page_pos`."""
    # An inner explode would let Spark infer a filter that parses every body a second time.
    exploded = responses.selectExpr(
        "*", "posexplode_outer(listings) AS (page_pos, listing)"
    )
    return exploded.filter("page_pos IS NOT NULL").drop("listings")


def extract_typed_listings(responses: DataFrame) -> DataFrame:
    """Return one typed row per listing from responses parsed with `TYPED_PAYLOAD`."""
    paths = (
        "id",
        "name",
        "rating",
        "review_count",
        "price",
        "is_closed",
        "coordinates.latitude",
        "coordinates.longitude",
        "location.city",
        "location.display_address",
        "transactions",
        "categories",
        "url",
        "phone",
        "distance",
    )
    return explode_listings(responses).select(
        "response_id",
        "page_pos",
        "run_id",
        "fetched_at",
        *(f"listing.{path}" for path in paths),
    )


def flatten_listings(listings: DataFrame) -> DataFrame:
    """Flatten the `listing` struct, parsed with `LOADED_PAYLOAD`, into raw schema columns."""
    return listings.withColumns(_build_raw_columns()).drop("listing")


@cache
def _build_raw_columns() -> dict[str, Column]:
    columns = {
        name: col(f"listing.{name}") for name in RAW_LISTINGS if name in LOADED_PAYLOAD
    }
    columns |= {name: col(f"listing.coordinates.{name}") for name in COORDINATES}
    columns |= {name: col(f"listing.location.{name}") for name in ADDRESS}
    columns |= {
        name: nested_to_json(columns[name]) for name in ("categories", "business_hours")
    }
    return columns | {"transactions": coalesce(columns["transactions"], array())}


def with_ingestion_timestamp(
    df: DataFrame, ingested_at: Column | datetime | None = None
) -> DataFrame:
    """Add `ingestion_timestamp`: a column, a fixed time, or by default the present moment."""
    timestamp = current_timestamp() if ingested_at is None else lit(ingested_at)
    return df.withColumn("ingestion_timestamp", timestamp)


def extract_snapshots(responses: DataFrame) -> DataFrame:
    """Flatten responses parsed with `LOADED_PAYLOAD` into listings timestamped by `fetched_at`."""
    return with_ingestion_timestamp(
        flatten_listings(explode_listings(responses)), col("fetched_at")
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches of raw rows. Duplicates are kept because staging handles deduplication."""
    return reduce(
        DataFrame.unionByName, (batch.select(*RAW_LISTINGS) for batch in batches)
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Report each top-level key and JSON type seen in listings, and whether the key is loaded."""
    responses = filter_successful_responses(pages).dropDuplicates(["response_id"])
    listing = explode(body_listings("map<string,variant>")).alias("listing")
    json_type = """
        CASE substring_index(coalesce(schema_of_variant(value), 'VOID'), '<', 1)
            WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'VOID' THEN 'null'
            ELSE 'number'
        END AS json_type
    """
    return (
        responses.select("run_id", "fetched_at", listing)
        .selectExpr("run_id", "fetched_at", "explode(listing) AS (payload_key, value)")
        .groupBy("payload_key", expr(json_type))
        .agg(
            expr("count(*) AS n_listings"),
            expr("count(DISTINCT run_id) AS n_runs"),
            expr("min(fetched_at) AS first_seen"),
        )
        .withColumn("is_loaded", col("payload_key").isin(*LOADED_PAYLOAD))
    )
