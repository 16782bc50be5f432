"""Builders for small test input tables. All names, addresses and responses are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bistrolake.sources.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_id_counter = count(1)


def at(timestamp: str) -> datetime:
    """Parse an ISO date or timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def categories(*titles: str | None) -> str:
    """Build a categories JSON string with the given titles."""
    return json.dumps([{"alias": "x", "title": title} for title in titles])


def hours(*periods: Sequence) -> str:
    """Build single-block business hours JSON from `(day, start, end[, is_overnight])` tuples."""
    keys = ("day", "start", "end", "is_overnight")
    return json.dumps([{"open": [dict(zip(keys, period)) for period in periods]}])


def snapshot(
    listing_id: str | None, stamp: str | None = "2025-01-15", **values: object
) -> dict:
    """Build a valid raw listing row with a monotonically increasing `ingest_seq`."""
    return {
        "id": listing_id,
        "name": f"Place {listing_id}",
        "rating": 4.0,
        "review_count": 10,
        "is_closed": False,
        "city": "Marlow",
        "ingestion_timestamp": stamp and at(stamp),
        "ingest_seq": next(_id_counter),
        **values,
    }


def payload(listing_id: str | None, **values: object) -> dict:
    """Build a valid listing payload as returned by the search API."""
    defaults = {
        "rating": 4.5,
        "review_count": 20,
        "is_closed": False,
        "location": {"city": "Marlow"},
    }
    return {"id": listing_id, "name": f"Fetched {listing_id}", **defaults, **values}


def response(listings: Iterable[dict] | int = 0, **values: object) -> dict:
    """Build a successful search response. An integer `listings` generates that many new listings."""
    response_id = next(_id_counter)
    if isinstance(listings, int):
        listings = [
            payload(f"{response_id}-{position}") for position in range(listings)
        ]
    return {
        "response_id": response_id,
        "run_id": 1,
        "anchor_id": 1,
        "quadrant": 0,
        "page_offset": 0,
        "attempt": 1,
        "fetched_at": at("2025-07-01T12:00"),
        "http_status": 200,
        "body": json.dumps({"businesses": list(listings)}),
        **values,
    }


def anchor(anchor_id: int, latitude: float, longitude: float, **values: object) -> dict:
    """Build an anchor row, which defines a neighborhood by its centre and radius."""
    centre = {"latitude": latitude, "longitude": longitude}
    defaults = {"area_id": 1, "name": f"Quarter {anchor_id}", "radius_m": 3000}
    return {"anchor_id": anchor_id, **centre, **defaults, **values}


def add_file(data_dir: str, name: str, rows: Sequence[dict]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_TABLES[name].items()}
    )
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{next(_id_counter)}.parquet",
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        add_file(str(data_dir), name, tables.get(name, ()))
    return str(data_dir)
