"""Plan collection runs: search cells, page requests and resume points for interrupted runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from bistrolake.functions.geo import haversine_m
from bistrolake.operators.paging import (
    CELL_KEYS,
    IS_BROKEN,
    MAX_OFFSET,
    PAGE_SIZE,
    with_running_offset_cap,
)
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.ordered import number_rows

SEARCH_TERM = "restaurants"
METRES_PER_DEGREE = 111_000
# (north, east) offset signs for quadrants 0 to 3: north-east, north-west, south-east, south-west.
QUADRANT_SIGNS = ((1, 1), (1, -1), (-1, 1), (-1, -1))

IS_NOT_AT_POLE = "latitude > -90 AND latitude < 90"


def subdivide_cells(circles: DataFrame) -> DataFrame:
    """Split each circle into four circles with half its `radius_m`, one per `quadrant`.

    The API caps the listings per search, so four searches can return four times as many.
    The new circles leave the original centre uncovered and extend slightly past its boundary.
    """
    signs_sql = ", ".join(f"struct({north}, {east})" for north, east in QUADRANT_SIGNS)
    quadrants = circles.selectExpr(
        "*", f"posexplode(array({signs_sql})) AS (quadrant, _sign)"
    )
    half_radius = "(radius_m DIV 2)"
    metres_per_degree_east = f"({METRES_PER_DEGREE} * cos(radians(latitude)))"
    cell_geometry = {
        "latitude": expr(
            f"latitude + _sign.col1 * {half_radius} / {METRES_PER_DEGREE}"
        ),
        "longitude": expr(
            f"longitude + _sign.col2 * {half_radius} / {metres_per_degree_east}"
        ),
        "radius_m": expr(half_radius),
    }
    return quadrants.withColumns(cell_geometry).drop("_sign")


def divisible_anchors(anchors: DataFrame) -> DataFrame:
    """Return the anchors whose search circle can be split into cells."""
    return anchors.filter(
        f"{IS_NOT_AT_POLE} AND longitude BETWEEN -180 AND 180 AND radius_m > 0"
    )


def search_cells(anchors: DataFrame) -> DataFrame:
    """Return the four cells of each divisible anchor, with their distance from the anchor."""
    centres = divisible_anchors(anchors).selectExpr(
        "*", "latitude AS anchor_latitude", "longitude AS anchor_longitude"
    )
    coordinate_cols = map(
        col, ("anchor_latitude", "anchor_longitude", "latitude", "longitude")
    )
    return subdivide_cells(centres).select(
        "anchor_id",
        "quadrant",
        "area_id",
        "latitude",
        "longitude",
        "radius_m",
        haversine_m(*coordinate_cols).alias("anchor_distance_m"),
    )


def number_cells(cells: DataFrame) -> DataFrame:
    """Add `cell_seq`, the order in which the search cells of an area are collected."""
    numbered = number_rows(cells, ["anchor_id", "quadrant"], "cell_seq", by=["area_id"])
    leading_cols = ["anchor_id", "quadrant", "area_id", "cell_seq"]
    return numbered.select(
        *leading_cols, *(name for name in cells.columns if name not in leading_cols)
    )


def page_requests(cells: DataFrame, term: str = SEARCH_TERM) -> DataFrame:
    """Generate one row per search cell and `page_offset` allowed by the API."""
    return cells.select(
        "*",
        expr(f"explode(sequence(0L, {MAX_OFFSET}L, {PAGE_SIZE}L)) AS page_offset"),
        lit(term).alias("term"),
        lit(PAGE_SIZE).alias("page_size"),
    )


def plan_next_collection(
    anchors: DataFrame, replayed_cells: DataFrame, term: str = SEARCH_TERM
) -> DataFrame:
    """Generate all page requests, flagging those past the offset cap hit by the area's last run."""
    anchor_last_runs = replayed_cells.groupBy("anchor_id").agg(
        expr("max(run_id) AS run_id")
    )
    area_last_runs = (
        anchors.join(anchor_last_runs, "anchor_id")
        .groupBy("area_id")
        .agg(expr("max(run_id) AS run_id"))
    )
    run_caps = replayed_cells.groupBy("run_id").agg(expr("min(found_cap) AS last_cap"))
    area_caps = skew_join(area_last_runs, run_caps, ["run_id"])
    cells = skew_join(search_cells(anchors), area_caps, ["area_id"], "left")
    return page_requests(cells, term).selectExpr(
        "anchor_id",
        "quadrant",
        "page_offset",
        "latitude",
        "longitude",
        "radius_m",
        "term",
        "page_size",
        "coalesce(page_offset > last_cap, false) AS beyond_last_cap",
    )


def resume_points(anchors: DataFrame, replayed_cells: DataFrame) -> DataFrame:
    """Return the offset range left to fetch for each unfinished cell of an interrupted run."""
    interrupted_cells = replayed_cells.filter(IS_BROKEN).selectExpr(
        *CELL_KEYS, "outcome AS reason", f"n_pages * {PAGE_SIZE} AS next_offset"
    )
    interrupted_runs = interrupted_cells.select("run_id").distinct()
    started_cells = skew_join(
        replayed_cells.select(*CELL_KEYS), interrupted_runs, ["run_id"], "left_semi"
    )
    anchor_areas = anchors.select("anchor_id", "area_id")
    run_areas = (
        skew_join(started_cells, anchor_areas, ["anchor_id"])
        .select("run_id", "area_id")
        .distinct()
    )
    unstarted_cells = (
        skew_join(anchor_areas, run_areas, ["area_id"])
        .selectExpr("*", f"explode(sequence(0, {len(QUADRANT_SIGNS) - 1})) AS quadrant")
        .join(started_cells, list(CELL_KEYS), "left_anti")
        .selectExpr(*CELL_KEYS, "'not_started' AS reason", "0L AS next_offset")
    )
    refused_cells = replayed_cells.filter("outcome = 'refused'")
    capped = with_running_offset_cap(
        interrupted_cells.unionByName(unstarted_cells), refused_cells
    )
    return capped.withColumnRenamed("cap_in_force", "max_offset").filter(
        "next_offset <= max_offset"
    )
