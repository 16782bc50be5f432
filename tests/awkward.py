"""Seeded generator for small input tables that consist mostly of edge cases.

All data is synthetic, and the malformed strings are intentional.
"""

import json
import math
import random
from datetime import timedelta

from tests.builders import anchor, at, categories, hours, payload, response, snapshot

# Cluster centres: a typical town, the antimeridian, near the North Pole and near (0, 0).
CENTRES = ((38.8, -117.2), (-12.0, 179.9995), (89.9985, 40.0), (0.001, 0.001))
TITLES = ("Noodle Houses", "Taprooms", "taprooms", "Crêperies", "", "🍜", "ｚ", None)
CODES = (
    "delivery",
    "delivery",
    "pickup",
    "restaurant_reservation",
    "Delivery",
    "",
    None,
)
NAMES = (
    "Café Olé",
    "cafe ole",
    "CAFÉ-OLÉ!",
    "Café Olés",
    "The Copper Kettle Tea Room",
    "ab",
    "a",
    "Copper Kettle Tea Room",
    "The Copper Kettle Tea Rooms",
    "Вельма 7",
    "Вельма 77",
    "𠮷野𠮷",
    "𠮷田𠮷",
    "!!",
    "",
    None,
)
CITIES = (
    "Quorvby Bay",
    "  quorvby   BAY ",
    "Quorvby Bay, CA",
    "West Velmica ca, (pier)",
    "w velmica",
    " élm-on/sea ",
    "Twin",
    "Loop A",
    "a (b) (c (d)",
    "(uptown)",
    "x\tbay\n",
    "ca",
    "o'hara's  st.ann & co",
    "Half",
    "Quorvbi Bey",
    "Élm-On/Séa",
    "",
    None,
)
BROKEN_JSON = (
    "[]",
    "null",
    " null ",
    "",
    '[{"title": "Cut',
    '{"title": "A"}',
    "[] x",
    "7",
    None,
)
ALIASES = (
    ("W Velmica", "West Velmica"),
    ("Quorvby Bay,", "Quorvby Bay"),
    ("Quorvby Bay,", "Quorvby Bay"),
    ("Twin", "West Velmica"),
    ("Twin", "Quorvby Bay"),
    ("Half", None),
    ("Half", "Zed"),
    ("Loop A", "Loop B"),
    ("Loop B", "Loop A"),
    ("Into Loop", "Loop A"),
    ("Self", "Self"),
    (None, "Nowhere"),
    ("Ca", None),
    ("", "Twin"),
    *((f"Hop {step}", f"Hop {step + 1}") for step in range(21)),
)


def generate_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    ids = ["", "A", "a", "a ", *(f"r{i}" for i in range(260))]
    snapshots = [row for listing_id in ids for row in _random_history(rng, listing_id)]
    snapshots += _extreme_value_snapshots()
    requests = [
        _random_request(rng, request_id, snapshots) for request_id in range(400)
    ]
    pages = [
        page
        for run_id in range(1, 13)
        for page in _random_run_responses(rng, run_id, ids)
    ]
    known_cities = ["Quorvby Bay"] * 2 + [
        "West Velmica",
        "west velmica",
        "Élm-On/Sea",
        "Zed ",
        None,
    ]
    return {
        "raw_listings": _with_duplicates(rng, snapshots),
        "search_pages": _with_duplicates(rng, pages),
        "locate_requests": _with_duplicates(rng, requests),
        "anchors": _build_anchors(),
        "city_aliases": [
            {"raw_city": alias, "canonical_city": name} for alias, name in ALIASES
        ],
        "known_cities": [{"city": city} for city in known_cities],
        "saved_searches": [_random_search(rng, search_id) for search_id in range(60)],
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_point(rng: random.Random) -> tuple[float | None, float | None]:
    if rng.random() < 0.12:
        outliers = [
            (0.0, 0.0),
            (None, 3.0),
            (-117.2, 38.8),
            (math.nan, 1.0),
            (-60.0, 20.0),
        ]
        return rng.choice(outliers)
    latitude, longitude = rng.choices(CENTRES, weights=(6, 2, 1, 1))[0]
    if rng.random() < 0.15:
        return latitude, longitude
    max_offset = rng.choice([0.001, 0.001, 0.006])
    lon_offset = rng.uniform(-max_offset, max_offset) * (30_000 if latitude > 89 else 1)
    return (
        latitude - rng.uniform(-0.001, max_offset),
        (longitude + lon_offset + 180) % 360 - 180,
    )


def _random_hours(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        monday = {"day": 0, "start": "0000", "end": "2359"}
        malformed = json.dumps([3, {"open": 5}, {}, {"open": [1, monday]}])
        always_open = hours(*((day, "0000", "0000", True) for day in range(7)))
        return rng.choice(
            [*BROKEN_JSON, malformed, malformed, always_open, always_open]
        )
    times = ("0000", "0100", "0230", "1100", "1900", "1901", "2359") * 4
    times += ("2400", "9:30", 1130, None)
    days = (0, 0, 0, 1, 2, 5, 6, 6) * 3 + ("0", "6", 7, -1, "Mon", " 1", 10**20, None)
    overnight_flags = (False, False, True, True, "TRUE", "false", "yes", None)
    periods = [
        (
            rng.choice(days),
            rng.choice(times),
            rng.choice(times),
            rng.choice(overnight_flags),
        )
        for _ in range(rng.randint(1, 8))
    ]
    return hours(*periods, *periods[: rng.randint(0, 1)])


def _random_categories(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([*BROKEN_JSON, '[1, "x", {"title": "Taprooms"}, {}]'])
    return categories(*rng.choices(TITLES, k=rng.randint(1, 4)))


def _random_history(rng: random.Random, listing_id: str) -> list[dict]:
    timestamps = (
        "2024-03-31T23:59:59.999999",
        "2024-04-01",
        "2024-04-01T00:00:01",
        "2024-08-09T01:00",
        "2024-08-09T19:00",
        "2025-02-04T23:59",
        "2025-02-05",
        "2025-08-04T01:00",
        None,
    )
    latitude, longitude = _random_point(rng)
    name, city = rng.choice(NAMES), rng.choice(CITIES)
    return [
        snapshot(
            listing_id,
            rng.choice(timestamps),
            name=name,
            city=city if rng.random() < 0.9 else rng.choice(CITIES),
            rating=rng.choice([4.0] * 6 + [0.0, -0.0, 5.0, 3.1415, None]),
            review_count=rng.choice([0, 5, 5, 17, 120, 4000, -1, None]),
            price=rng.choice(["$"] * 5 + ["$$$$", "", None]),
            is_closed=rng.choice([False] * 8 + [True, None]),
            latitude=latitude,
            longitude=longitude,
            address1=rng.choice(["1 Made-Up Way"] * 6 + ["", None]),
            categories=_random_categories(rng),
            business_hours=_random_hours(rng),
            transactions=rng.choice(
                [None, [], *(rng.choices(CODES, k=3) for _ in range(4))]
            ),
        )
        for _ in range(rng.choice([1, 2, 3, 6, 12]))
    ]


def _extreme_value_snapshots() -> list[dict]:
    overrides = [
        *({"rating": rating} for rating in (math.nan, math.inf, -3.0)),
        *({"review_count": count} for count in (2**63 - 1, -(2**63))),
        *({"longitude": longitude} for longitude in (math.inf, 180.0, -0.0, 1e300)),
        {"ingestion_timestamp": at("1969-12-31T23:59:59.5")},
    ]
    defaults = {"city": "Extreme", "latitude": 10.0, "longitude": 10.0}
    return [
        snapshot(f"x{i}", **(defaults | override))
        for i, override in enumerate(overrides)
    ]


def _random_request(rng: random.Random, request_id: int, snapshots: list[dict]) -> dict:
    row = rng.choice(snapshots)
    base_time = row["ingestion_timestamp"] or at("2024-01-01T01:00:59")
    offset_us = rng.choice([0, -1, 1, 3600 * 10**6 * rng.randint(-200, 200)])
    return {
        "request_id": request_id,
        "requested_at": base_time + timedelta(microseconds=offset_us),
        "listing_id": rng.choice([row["id"]] * 8 + ["", "unknown", None]),
    }


def _random_listing(rng: random.Random, ids: list[str], valid_only: bool) -> dict:
    if rng.random() < 0.1:
        return {
            "id": rng.choice(ids),
            "location": None,
            "transactions": None,
            "categories": None,
        }
    periods = [
        (rng.randint(0, 1), "1100", "2200", False) for _ in range(rng.randint(0, 2))
    ]
    return payload(
        rng.choice([*ids, "new", "newer"] + ([] if valid_only else [None] * 9)),
        rating=rng.choice([4, 4.5, None] + ([] if valid_only else [7.5, -1])),
        is_closed=rng.choice([False] * 5 + [True, None]),
        location={
            "city": rng.choice(CITIES),
            "display_address": ["1 Made-Up Way", None],
        },
        coordinates=rng.choice(
            [{"latitude": 38.8, "longitude": -117.2}, {"latitude": None}]
        ),
        categories=[{"title": "Crêperies", "unknown": [1, None]}, {"alias": 'q"\\'}],
        business_hours=json.loads(hours(*periods)),
        **{
            rng.choice(["wait", "Wait", "a.b"]): rng.choice(
                [1, 1.5, "1", True, None, [], {}]
            )
        },
    )


def _random_run_responses(
    rng: random.Random, run_id: int, ids: list[str]
) -> list[dict]:
    """Generate a run's responses. Runs 1-6 are loadable, 7+ have invalid listings, 8+ may fail."""
    end_cases = [
        {},
        {},
        {"http_status": 400},
        {"body": "{}"},
        {"body": '{"businesses": {"id": 1}}'},
    ]
    if run_id >= 8:
        end_cases += [{"http_status": status} for status in (429, 500, None)]
        end_cases += [
            {"body": body} for body in ('{"businesses": [', "[]", "{} x", "null", None)
        ]
        end_cases += [{"page_offset": offset} for offset in (25, -50, 1000)]
    fetched_at = at(
        rng.choice(["2025-02-05", "2025-08-04T00:55", "2025-09-01T23:59:59"])
    )
    pages = []
    for anchor_id in rng.sample(range(1, 12), 2):
        for quadrant in rng.sample(range(4), 3):
            cell = {"run_id": run_id, "anchor_id": anchor_id, "quadrant": quadrant}
            cell["fetched_at"] = fetched_at + timedelta(minutes=rng.choice([0, 5, 7]))
            page_sizes = [50] * rng.choice([0, 0, 1, 2]) + [rng.randint(0, 9), 3]
            pages.append(response(**cell, http_status=429))
            for page_index, page_size in enumerate(page_sizes):
                listings = [
                    _random_listing(rng, ids, run_id <= 6) for _ in range(page_size)
                ]
                overrides = (
                    rng.choice(end_cases) if page_index == len(page_sizes) - 2 else {}
                )
                page = response(
                    listings, **cell, page_offset=50 * page_index, attempt=2
                )
                pages.append(page | overrides)
    return pages


def _build_anchors() -> list[dict]:
    return [
        anchor(1, 38.795, -117.205, radius_m=1701),
        anchor(2, 38.795, -117.205, radius_m=1701),
        anchor(3, 38.795, -117.205, radius_m=400),
        anchor(4, 38.8, -117.2, radius_m=1),
        anchor(5, -12.0, -179.999, area_id=2, radius_m=500),
        anchor(6, 89.999, -100.0, area_id=2),
        anchor(7, 90.0, 0.0, area_id=2),
        anchor(8, 0.0, 0.0, area_id=3, radius_m=600),
        anchor(9, 10.0, 200.0, area_id=3),
        anchor(10, 38.801, -117.201, area_id=3, radius_m=-9_000_000),
    ]


def _random_search(rng: random.Random, search_id: int) -> dict:
    def random_filter(values: tuple) -> list | None:
        samples = [rng.choices(values, k=3) for _ in range(3)]
        return rng.choice([None, None, [], [], [None], *samples])

    return {
        "search_id": search_id,
        "cities": random_filter(
            ("Quorvby Bay", "West Velmica", "Zed", "quorvby bay", None)
        ),
        "categories": random_filter(TITLES),
        "transactions": random_filter(CODES),
        "day_name": rng.choice([None] * 4 + ["Monday", "Monday", "Sunday", "monday"]),
        "at_time": rng.choice([None, 0, 3600, 68_401, 90_000, -5]),
        "selected_row": rng.choice([None, -1, 0, 1, 4, 9, 30, 150, 10**12]),
    }
