"""Build map markers, marker clusters and restaurant location lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from bistrolake.functions.display import rating_line
from bistrolake.functions.geo import is_on_globe
from bistrolake.functions.listing import popularity_key
from bistrolake.primitives.joins import salted_join

GRID_LEVELS = (0, 2, 4, 6, 8, 10)
REQUESTS_PER_SALT = 50_000


def mappable_listings(listings: DataFrame) -> DataFrame:
    """Keep rows that have both coordinates, without validating their range."""
    return listings.dropna(subset=["latitude", "longitude"])


def marker_labels(dimension: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the position and plain-text tooltip and popup lines for each mappable row."""
    return mappable_listings(dimension).select(
        *keep,
        "id",
        "latitude",
        "longitude",
        expr("name AS tooltip"),
        rating_line(col("rating"), col("review_count")).alias("rating_line"),
        expr("price AS price_line"),
        expr("concat_ws(', ', address1, city) AS address_line"),
    )


def cluster_points(
    listings: DataFrame, levels: Sequence[int] = GRID_LEVELS
) -> DataFrame:
    """Compute each grid cell's count, centroid and top listing; level n has 2**n cells per degree.

    Listings are aggregated only at the finest level, which is then rolled up to coarser levels.
    """
    finest_level = max(levels)
    grid_cells = (
        listings.filter(is_on_globe(col("latitude"), col("longitude")))
        .groupBy(
            expr(f"floor(latitude * {2**finest_level}) AS fine_row"),
            expr(f"floor(longitude * {2**finest_level}) AS fine_col"),
        )
        .agg(
            expr("count(*) AS n"),
            expr("sum(latitude) AS latitude_sum"),
            expr("sum(longitude) AS longitude_sum"),
            F.min(popularity_key()).alias("top"),
        )
    )
    return (
        grid_cells.withColumn("grid_level", explode(array(*map(lit, levels))))
        .groupBy(
            "grid_level",
            expr(f"shiftright(fine_row, {finest_level} - grid_level) AS grid_row"),
            expr(f"shiftright(fine_col, {finest_level} - grid_level) AS grid_col"),
        )
        .agg(
            expr("sum(n) AS n_listings"),
            expr("sum(latitude_sum) / sum(n) AS latitude"),
            expr("sum(longitude_sum) / sum(n) AS longitude"),
            expr("min(top).id AS top_id"),
        )
    )


def locate_listings(restaurants: DataFrame, requests: DataFrame) -> DataFrame:
    """Left-join each distinct request to its restaurant, salting hot keys to reduce skew."""
    output_columns = ["name", "city", "latitude", "longitude"]
    locations = restaurants.selectExpr(
        "id AS listing_id", "true AS found", *output_columns
    )
    distinct_requests = requests.select("request_id", "listing_id").distinct()
    joined = salted_join(
        distinct_requests,
        locations,
        ["listing_id"],
        ["request_id"],
        REQUESTS_PER_SALT,
        "left",
    )
    return joined.selectExpr(
        "request_id", "listing_id", "found IS NOT NULL AS found", *output_columns
    )
