"""Proximity queries and spatial clustering of restaurants. All expect one row per listing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, explode, expr, lit, when

from bistrolake.functions.arrays import distinct_values
from bistrolake.functions.dates import minute_of_week
from bistrolake.functions.hours import span_covers, week_spans
from bistrolake.functions.listing import popularity_key
from bistrolake.operators.curation import filter_located
from bistrolake.operators.maps import REQUESTS_PER_SALT
from bistrolake.primitives.components import with_component
from bistrolake.primitives.grid import CellLimits
from bistrolake.primitives.joins import salted_join, skew_join
from bistrolake.primitives.nearby import (
    POINT_COLUMNS,
    SurfaceIndex,
    find_top_k_within_radius,
    spatial_block_key,
    find_k_nearest,
)
from bistrolake.primitives.ranking import top_k_per_group
from bistrolake.sources.scratch import materialize

# Every target is also a query point, so use a lower threshold for crowded cells.
_COMPETITOR_CELL_LIMITS = CellLimits(crowded=500, refined=48)


def find_nearest_competitors(
    listings: DataFrame, k: int = 5, radius_m: float = 1000.0
) -> DataFrame:
    """Find the `k` nearest other restaurants within `radius_m` that share a category.

    The search runs per category. A competitor in the overall top k is also in the top k of every
    shared category, so its match count equals the number of shared categories.
    """
    title = explode(distinct_values(col("category_titles"))).alias("title")
    category_points = materialize(
        filter_located(listings).select("id", *POINT_COLUMNS, title)
    )
    competitors = category_points.withColumnRenamed("id", "rival_id")
    neighbors = find_k_nearest(
        category_points,
        competitors,
        query_id="id",
        target_id="rival_id",
        k=k + 1,
        reach_m=radius_m,
        by=["title"],
        limits=_COMPETITOR_CELL_LIMITS,
    )
    competitor_pairs = (
        neighbors.filter("id != rival_id")
        .groupBy("id", "rival_id", "distance_m")
        .agg(expr("int(count(*)) AS n_shared"))
    )
    ranked = top_k_per_group(competitor_pairs, ["id"], ["distance_m", "rival_id"], k)
    return ranked.select("id", "place", "rival_id", "distance_m", "n_shared")


def fill_missing_cities(
    restaurants: DataFrame,
    known_cities: DataFrame,
    k: int = 5,
    radius_m: float = 1000.0,
) -> DataFrame:
    """Suggest a city by k-nearest-neighbor vote where the city is missing or unrecognized."""
    city_lookup = known_cities.distinct().selectExpr("city", "true AS is_trusted")
    located = filter_located(restaurants).select("id", "city", *POINT_COLUMNS)
    flagged = materialize(skew_join(located, city_lookup, ["city"], "left"))
    unmatched = flagged.filter("is_trusted IS NULL")
    labeled_points = flagged.filter("is_trusted").selectExpr(
        "id AS voter", "city AS suggested_city", *POINT_COLUMNS
    )
    query_points = unmatched.select("id", *POINT_COLUMNS)
    suggestions = (
        find_k_nearest(
            query_points,
            labeled_points,
            query_id="id",
            target_id="voter",
            k=k,
            reach_m=radius_m,
        )
        .groupBy("id", "suggested_city")
        .count()
        .groupBy("id")
        .agg(
            expr(
                "min_by(suggested_city, struct(-count, suggested_city)) AS suggested_city"
            ),
            expr("int(sum(count)) AS n_voters"),
            expr("int(max(count)) AS n_votes"),
        )
    )
    return unmatched.select("id", "city").join(suggestions, "id", "left").fillna(0)


def find_open_alternatives(
    listings: DataFrame, requests: DataFrame, k: int = 3, radius_m: float = 500.0
) -> DataFrame:
    """Find the `k` most popular open restaurants nearby for each request for a closed one.

    Requests are deduplicated by location and minute of the week, so even the most requested
    restaurant triggers at most one search per minute of the week.
    """
    spans = week_spans(col("business_hours")).alias("spans")
    restaurants = materialize(
        filter_located(listings).select("id", "popularity_score", *POINT_COLUMNS, spans)
    )
    is_open = exists("spans", lambda span: span_covers(span, col("minute")))
    minute = minute_of_week(col("requested_at")).alias("minute")
    distinct_requests = requests.distinct().select(
        "request_id", expr("listing_id AS id"), minute
    )
    query_keys = [*POINT_COLUMNS, "minute"]
    enriched_requests = salted_join(
        distinct_requests, restaurants, ["id"], ["request_id"], REQUESTS_PER_SALT
    )
    off_hours_requests = materialize(
        enriched_requests.filter(~is_open).select("request_id", *query_keys)
    )
    alternatives = find_top_k_within_radius(
        off_hours_requests.select(*query_keys).distinct(),
        restaurants.filter("size(spans) > 0"),
        reach_m=radius_m,
        eligible=is_open,
        sort_key=popularity_key(),
        keep=["id", "popularity_score"],
        k=k,
    )
    recommendations = skew_join(off_hours_requests, alternatives, query_keys)
    return recommendations.select(
        "request_id", "place", "id", "popularity_score", "distance_m"
    )


def cluster_restaurant_districts(
    listings: DataFrame, radius_m: float = 150.0, min_samples: int = 5
) -> DataFrame:
    """Cluster located listings into districts with DBSCAN, labeled `core`, `border` or `noise`.

    Listings with identical coordinates form one weighted site. Core sites within a small spatial
    block are all neighbors, so connected components are computed over blocks instead of site pairs.
    """
    points = materialize(filter_located(listings).select("id", *POINT_COLUMNS))
    sites = points.groupBy(*POINT_COLUMNS).agg(
        expr("count(*) AS weight"), expr("min(id) AS site_id")
    )
    radius_col = lit(radius_m)
    neighbor_counts = materialize(
        SurfaceIndex(sites.drop("site_id"), radius_m)
        .total_within(sites.drop("weight"), radius_col)
        .withColumnRenamed("total", "n_near")
        .withColumn(
            "core_block",
            when(col("n_near") >= min_samples, spatial_block_key(radius_m)),
        )
    )
    core_sites = neighbor_counts.filter("core_block IS NOT NULL").withColumnRenamed(
        "core_block", "block"
    )
    neighbor_blocks = materialize(
        SurfaceIndex(
            core_sites.selectExpr(*POINT_COLUMNS, "block", "1L AS weight"), radius_m
        ).total_within(
            neighbor_counts.select(*POINT_COLUMNS, "core_block"),
            radius_col,
            labels=["block"],
        )
    )
    edges = neighbor_blocks.selectExpr("core_block AS a", "block AS b")
    blocks = core_sites.groupBy("block").agg(expr("min(site_id) AS site_id"))
    blocks = materialize(with_component(blocks, "block", edges))
    district_ids = blocks.groupBy("component").agg(expr("min(site_id) AS district_id"))
    site_districts = (
        skew_join(
            neighbor_blocks, skew_join(blocks, district_ids, ["component"]), ["block"]
        )
        .groupBy(*POINT_COLUMNS)
        .agg(expr("min(district_id) AS district_id"))
    )
    kind_expr = f"""
        CASE WHEN n_near >= {min_samples} THEN 'core'
             WHEN district_id IS NOT NULL THEN 'border'
             ELSE 'noise'
        END AS kind
    """
    clustered_sites = neighbor_counts.join(site_districts, list(POINT_COLUMNS), "left")
    return skew_join(points, clustered_sites, POINT_COLUMNS).selectExpr(
        "id", "n_near", kind_expr, "district_id"
    )
