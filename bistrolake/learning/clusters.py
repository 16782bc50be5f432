"""K-means clustering of restaurants by location and by opening hours."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bistrolake.functions.dates import HOURS_PER_WEEK
from bistrolake.functions.hours import open_full_hours, week_spans
from bistrolake.operators.curation import filter_located
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.kmeans import cluster_groups
from bistrolake.primitives.nearby import POINT_COLUMNS
from bistrolake.sources.scratch import materialize

# Convergence tolerance in degrees (about five metres). Smaller shifts do not affect searches.
_ANCHOR_TOLERANCE = 5e-5


def propose_anchors(
    restaurants: DataFrame, per_city: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Cluster each city's restaurants and return their assignments and the anchors (centroids)."""
    keys = ["city", *POINT_COLUMNS]
    located_df = materialize(
        filter_located(restaurants).filter("city IS NOT NULL").select("id", *keys)
    )
    # A degree of longitude is shorter than a degree of latitude, so scale it by a per-city factor.
    scales_df = located_df.groupBy("city").agg(
        expr("cos(radians(round(avg(latitude), 9))) AS scale")
    )
    points_df = skew_join(
        located_df.groupBy(*keys).count(), scales_df, ["city"]
    ).selectExpr(
        *keys,
        "city AS group",
        "array(latitude, longitude * scale) AS vector",
        "count AS weight",
    )
    clustered_df = materialize(
        cluster_groups(points_df, per_city, 2, tolerance=_ANCHOR_TOLERANCE)
    )
    anchors_df = clustered_df.groupBy("city", "cluster_no").agg(
        *(
            expr(f"sum({axis} * weight) / sum(weight) AS anchor_{axis}")
            for axis in POINT_COLUMNS
        ),
        expr("sum(weight) AS n_listings"),
    )
    members_df = skew_join(
        skew_join(located_df, clustered_df, keys), anchors_df, ["city", "cluster_no"]
    )
    return members_df.select("id", *anchors_df.drop("n_listings").columns), anchors_df


def opening_patterns(listings: DataFrame, k: int = 8) -> tuple[DataFrame, DataFrame]:
    """Cluster listings by the hours of the week at which they are open.

    Returns the cluster assignments of listings with at least one open hour, and the clusters with
    their size and `mean_pattern`: the fraction of their listings open at each hour.
    """
    open_hours = open_full_hours(week_spans(col("business_hours"))).alias("open_hours")
    hours_df = materialize(listings.select("id", open_hours)).filter(
        "size(open_hours) > 0"
    )
    week_hours = f"sequence(0, {HOURS_PER_WEEK - 1})"
    patterns_df = (
        hours_df.groupBy("open_hours")
        .agg(expr("count(*) AS weight"))
        .selectExpr(
            "*",
            "'week' AS group",
            f"transform({week_hours}, hour -> double(array_contains(open_hours, hour))) AS vector",
        )
    )
    clustered_df = materialize(
        cluster_groups(patterns_df, k, HOURS_PER_WEEK).drop("vector")
    )
    sizes_df = clustered_df.groupBy("cluster_no").agg(expr("sum(weight) AS n_listings"))
    open_fraction = "hour -> coalesce(try_element_at(n_open, hour), 0) / n_listings"
    centroids_df = materialize(
        clustered_df.selectExpr("cluster_no", "weight", "explode(open_hours) AS hour")
        .groupBy("cluster_no", "hour")
        .agg(expr("sum(weight) AS n"))
        .groupBy("cluster_no")
        .agg(expr("map_from_entries(collect_list(struct(hour, n))) AS n_open"))
        .join(sizes_df, "cluster_no")
        .withColumn("mean_pattern", expr(f"transform({week_hours}, {open_fraction})"))
        .drop("n_open")
    )
    # Start with the centroid's squared distance to the zero vector and adjust for each open hour.
    squared_distance = """
        greatest(0D, aggregate(
            open_hours,
            aggregate(mean_pattern, 0D, (total, share) -> total + share * share),
            (total, hour) -> total + 1 - 2 * mean_pattern[hour])) AS squared_distance
    """
    distances_df = skew_join(clustered_df, centroids_df, ["cluster_no"]).selectExpr(
        "open_hours", "size(open_hours) AS n_open_hours", "cluster_no", squared_distance
    )
    return (
        skew_join(hours_df, distances_df, ["open_hours"]).drop("open_hours"),
        centroids_df,
    )
