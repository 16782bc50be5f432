"""Spatial queries that relate restaurants to search anchors and cells."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, collect_list, exists, expr, struct

from bistrolake.functions.geo import haversine_m
from bistrolake.functions.listing import popularity_order
from bistrolake.operators.cells import (
    IS_NOT_AT_POLE,
    divisible_anchors,
    search_cells,
    subdivide_cells,
)
from bistrolake.operators.curation import filter_located
from bistrolake.operators.paging import PAGE_SIZE
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.nearby import (
    POINT_COLUMNS,
    CircleIndex,
    find_nearest_unbounded,
)
from bistrolake.primitives.ranking import top_k_per_group
from bistrolake.sources.scratch import materialize, materialize_as_table

CIRCLE_COLUMNS = (*POINT_COLUMNS, "radius_m")

# Nearly every restaurant has an anchor within this radius. The search widens only for the rest.
_TYPICAL_ANCHOR_DISTANCE_M = 10_000.0


def build_weighted_sites(listings: DataFrame) -> DataFrame:
    """Group located listings by coordinates, with the listing count as each point's `weight`."""
    return (
        filter_located(listings).groupBy(*POINT_COLUMNS).agg(expr("count(*) AS weight"))
    )


def nearest_anchor(listings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join each located listing to its nearest anchor, with no distance limit."""
    targets = filter_located(anchors).selectExpr(
        "anchor_id", "name AS anchor_name", *CIRCLE_COLUMNS
    )
    points = materialize(filter_located(listings).select("id", *POINT_COLUMNS))
    nearest = find_nearest_unbounded(
        points,
        targets,
        query_id="id",
        target_id="anchor_id",
        usual_reach_m=_TYPICAL_ANCHOR_DISTANCE_M,
    )
    return (
        points.select("id")
        .join(nearest, "id", "left")
        .selectExpr(
            "id",
            "anchor_id",
            "anchor_name",
            "distance_m",
            "distance_m <= radius_m AS is_inside",
        )
    )


def neighborhood_leaders(
    listings: DataFrame, anchors: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the `top_k` most popular restaurants and the total count within each anchor's radius.

    Anchors with the same center and radius share a single search.
    """
    output_columns = ["id", "name", "popularity_score"]
    located_anchors = filter_located(anchors).select("anchor_id", *CIRCLE_COLUMNS)
    circles = located_anchors.select(*CIRCLE_COLUMNS).distinct()
    targets = filter_located(listings).select(*output_columns, *POINT_COLUMNS)
    matches = CircleIndex(targets).within(circles, col("radius_m"))
    counts = matches.groupBy(*CIRCLE_COLUMNS).agg(expr("count(*) AS n_within"))
    top_ranked = top_k_per_group(
        matches, CIRCLE_COLUMNS, popularity_order(), top_k
    ).join(counts, list(CIRCLE_COLUMNS))
    return skew_join(located_anchors, top_ranked, CIRCLE_COLUMNS).select(
        "anchor_id", "place", *output_columns, "distance_m", "n_within"
    )


def coverage_gaps(listings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Count the restaurants that each anchor's cells miss inside its radius or cover outside it.

    All counts come from one radius search per distinct circle, wide enough to include its cells.
    """
    eligible_anchors = divisible_anchors(anchors)
    circles = materialize(eligible_anchors.dropDuplicates(list(CIRCLE_COLUMNS)))
    cell_extents = (
        search_cells(circles)
        .groupBy("anchor_id")
        .agg(
            collect_list(struct(*CIRCLE_COLUMNS)).alias("cells"),
            expr("max(anchor_distance_m + radius_m) + 1 AS cell_reach_m"),
        )
    )
    search_areas = circles.join(cell_extents, "anchor_id").selectExpr(
        *CIRCLE_COLUMNS, "cells", "greatest(radius_m, cell_reach_m) AS reach_m"
    )
    sites = build_weighted_sites(listings).withColumn("site", struct(*POINT_COLUMNS))
    site_coords = col("site.latitude"), col("site.longitude")
    in_cell = exists(
        "cells",
        lambda c: haversine_m(c.latitude, c.longitude, *site_coords) <= c.radius_m,
    )
    predicates = {
        "n_inside": "is_inside",
        "n_missed_own": "is_inside AND NOT in_own_cell",
        "n_missed_all": "is_inside AND NOT in_any_cell",
        "n_beyond": "in_own_cell AND NOT is_inside",
    }
    counts = (
        CircleIndex(sites)
        .within(search_areas, col("reach_m"))
        .withColumns(
            {"is_inside": expr("distance_m <= radius_m"), "in_own_cell": in_cell}
        )
        .withColumn(
            "in_any_cell", bool_or("in_own_cell").over(Window.partitionBy("site"))
        )
        .groupBy(*CIRCLE_COLUMNS)
        .agg(
            *(
                expr(f"sum(IF({predicate}, weight, 0)) AS {name}")
                for name, predicate in predicates.items()
            )
        )
    )
    return (
        skew_join(eligible_anchors, counts, CIRCLE_COLUMNS, "left")
        .select("anchor_id", *predicates)
        .fillna(0)
    )


def split_dense_cells(
    listings: DataFrame,
    anchors: DataFrame,
    max_listings: int = PAGE_SIZE,
    min_radius_m: int = 200,
) -> DataFrame:
    """Subdivide search cells until each has at most `max_listings` or cannot be split further."""
    cells = search_cells(anchors).selectExpr(
        "anchor_id", "string(quadrant) AS cell_path", *CIRCLE_COLUMNS
    )
    index = CircleIndex(build_weighted_sites(listings))
    should_split = f"n_listings > {max_listings} AND radius_m >= {min_radius_m} AND {IS_NOT_AT_POLE}"
    cells_by_depth = []
    while not cells_by_depth or not cells.isEmpty():
        totals = index.total_within(
            cells.select(*CIRCLE_COLUMNS).distinct(), col("radius_m")
        )
        cell_counts = materialize_as_table(
            skew_join(cells, totals, CIRCLE_COLUMNS, "left")
            .selectExpr(*cells.columns, "coalesce(total, 0) AS n_listings")
            .selectExpr("*", f"{should_split} AS is_split")
        )
        cells_by_depth.append(cell_counts)
        cells = subdivide_cells(cell_counts.filter("is_split")).selectExpr(
            "anchor_id",
            "concat(cell_path, string(quadrant)) AS cell_path",
            *CIRCLE_COLUMNS,
        )
    return reduce(DataFrame.unionByName, cells_by_depth)
