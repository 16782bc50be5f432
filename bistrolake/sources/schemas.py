"""Schema definitions for the input tables, the listing payload and the marts."""

from collections.abc import Mapping

Fields = Mapping[str, str]


def to_ddl(fields: Fields) -> str:
    """Format fields as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


def to_struct_type(fields: Fields) -> str:
    """Format fields as a DDL struct type string."""
    return f"struct<{to_ddl(fields)}>"


RAW_LISTINGS: Fields = {
    "id": "string",
    "name": "string",
    "rating": "double",
    "review_count": "bigint",
    "price": "string",
    "categories": "string",
    "latitude": "double",
    "longitude": "double",
    "ingestion_timestamp": "timestamp",
    "is_closed": "boolean",
    "address1": "string",
    "address2": "string",
    "address3": "string",
    "city": "string",
    "zip_code": "string",
    "state": "string",
    "country": "string",
    "transactions": "array<string>",
    "business_hours": "string",
    "ingest_seq": "bigint",
}

# Stored raw rows also carry lineage columns. Both are null for imported history.
LOADED_LISTINGS: Fields = {"run_id": "bigint", "fetch_order": "bigint", **RAW_LISTINGS}

# Rows ingested by a stream reference their source response instead.
STORED_LISTINGS: Fields = {
    **LOADED_LISTINGS,
    "response_id": "bigint",
    "page_pos": "int",
}

# A listing extracted from a response, keyed by response and position instead of `ingest_seq`.
LANDED_LISTINGS: Fields = {
    "response_id": "bigint",
    "page_pos": "int",
    **{name: dtype for name, dtype in RAW_LISTINGS.items() if name != "ingest_seq"},
}

SEARCH_PAGES: Fields = {
    "response_id": "bigint",
    "run_id": "bigint",
    "anchor_id": "bigint",
    "quadrant": "int",
    "page_offset": "bigint",
    "attempt": "int",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

ANCHORS: Fields = {
    "anchor_id": "bigint",
    "area_id": "bigint",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
    "radius_m": "bigint",
}

LOCATE_REQUESTS: Fields = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "listing_id": "string",
}

CITY_ALIASES: Fields = {"raw_city": "string", "canonical_city": "string"}

KNOWN_CITIES: Fields = {"city": "string"}

SAVED_SEARCHES: Fields = {
    "search_id": "bigint",
    "cities": "array<string>",
    "categories": "array<string>",
    "transactions": "array<string>",
    "day_name": "string",
    "at_time": "int",
    "selected_row": "bigint",
}

INPUT_TABLES: Mapping[str, Fields] = {
    "raw_listings": RAW_LISTINGS,
    "search_pages": SEARCH_PAGES,
    "anchors": ANCHORS,
    "locate_requests": LOCATE_REQUESTS,
    "city_aliases": CITY_ALIASES,
    "known_cities": KNOWN_CITIES,
    "saved_searches": SAVED_SEARCHES,
}

COORDINATES: Fields = {"latitude": "double", "longitude": "double"}

ADDRESS: Fields = dict.fromkeys(
    ("address1", "address2", "address3", "city", "zip_code", "state", "country"),
    "string",
)

# One element of the `businesses` array of a search response.
PAYLOAD: Fields = {
    "id": "string",
    "alias": "string",
    "name": "string",
    "image_url": "string",
    "url": "string",
    "rating": "double",
    "review_count": "bigint",
    "price": "string",
    "is_closed": "boolean",
    "phone": "string",
    "display_phone": "string",
    "distance": "double",
    "coordinates": to_struct_type(COORDINATES),
    "location": to_struct_type({**ADDRESS, "display_address": "array<string>"}),
    "transactions": "array<string>",
    "categories": "array<struct<alias:string,title:string>>",
    "business_hours": "string",
}


def payload_fields(*names: str) -> Fields:
    """Return a subset of the payload schema, so a job parses only the fields it needs."""
    return {name: PAYLOAD[name] for name in names}


# Payload fields loaded into the raw table. Reading nested JSON as a string preserves unknown keys.
LOADED_PAYLOAD: Fields = {
    **payload_fields("id", "name", "rating", "review_count", "price", "is_closed"),
    **payload_fields("coordinates", "location", "transactions", "business_hours"),
    "categories": "string",
}

DIMENSION: Fields = {
    "id": "string",
    "name": "string",
    "rating": "double",
    "review_count": "bigint",
    "price": "string",
    "categories": "string",
    "category_titles": "array<string>",
    "latitude": "double",
    "longitude": "double",
    "popularity_score": "double",
    "is_closed": "boolean",
    "address1": "string",
    "address2": "string",
    "address3": "string",
    "city": "string",
    "city_raw": "string",
    "zip_code": "string",
    "state": "string",
    "country": "string",
    "transactions": "array<string>",
    "business_hours": "string",
    "ingestion_timestamp": "timestamp",
}

OPENING_HOURS: Fields = {
    "restaurant_id": "string",
    "day_of_week": "bigint",
    "day_name": "string",
    "start_time": "int",
    "end_time": "int",
    "is_overnight": "boolean",
}
