"""Transform the raw history into marts: staging, city mapping, dimension and opening hours."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline

from bistrolake.functions.geo import is_located
from bistrolake.functions.hours import day_name, hour_blocks, period_fields
from bistrolake.functions.listing import (
    category_titles,
    default_price,
    popularity_score,
)
from bistrolake.functions.reuse import of_column
from bistrolake.functions.text import clean_city
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.ranking import deduplicate_wide_rows
from bistrolake.sources.schemas import DIMENSION, OPENING_HOURS, RAW_LISTINGS

# Order snapshots by ingestion time; on ties, the last one inserted is the latest.
SNAPSHOT_ORDER = ("ingestion_timestamp", "ingest_seq")


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def newest_snapshots(raw: DataFrame) -> DataFrame:
    """Return the latest full row for each listing. Nulls are never filled from older rows."""
    return deduplicate_wide_rows(drop_null_keys(raw, ["id"]), ["id"], SNAPSHOT_ORDER)


def clean_snapshots(snapshots: DataFrame, state: str = "ca") -> DataFrame:
    """Convert raw rows to the staging schema, with a cleaned `city` and the original `city_raw`."""
    columns: list[Column | str] = [
        name for name in snapshots.columns if name != "ingest_seq"
    ]
    city_index = columns.index("city")
    cleaned_city = of_column(clean_city, "city", state)
    columns[city_index : city_index + 1] = [
        expr("city AS city_raw"),
        cleaned_city.alias("city"),
    ]
    return snapshots.select(*columns)


def stage_listings(raw: DataFrame, state: str = "ca") -> DataFrame:
    """Deduplicate to one row per listing, including closed listings, then clean those rows."""
    return clean_snapshots(newest_snapshots(raw.selectExpr(*RAW_LISTINGS)), state)


def canonicalize(
    df: DataFrame, aliases: DataFrame, city_col: str = "city"
) -> DataFrame:
    """Map a cleaned city to its canonical name (one hop only) and move the column to the end.

    Duplicate alias keys produce duplicate rows, which the dimension's uniqueness test reports.
    """
    joined = skew_join(
        df, aliases.withColumnRenamed("raw_city", city_col), [city_col], "left"
    )
    other_cols = [name for name in df.columns if name != city_col]
    return joined.selectExpr(
        *other_cols, f"coalesce(canonical_city, {city_col}) AS {city_col}"
    )


def deduplicate_aliases(aliases: DataFrame) -> DataFrame:
    """Return one row per alias key, with the minimum city name `canonicalize` would map it to."""
    min_city = expr("min(coalesce(canonical_city, raw_city)) AS canonical_city")
    return aliases.groupBy("raw_city").agg(min_city)


def keep_operating(listings: DataFrame) -> DataFrame:
    """Filter to operating listings; a null `is_closed` is treated as closed."""
    return listings.filter("NOT is_closed")


def with_titles_and_score(listings: DataFrame) -> DataFrame:
    """Add `category_titles` and `popularity_score`."""
    return listings.withColumns(
        {
            "category_titles": of_column(category_titles, "categories"),
            "popularity_score": popularity_score(col("rating"), col("review_count")),
        }
    )


def build_dimension(mapped_listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the restaurant dimension of scored, operating listings, plus any columns in `keep`."""
    scored = with_titles_and_score(keep_operating(mapped_listings))
    return scored.withColumn("price", default_price(col("price"))).selectExpr(
        *DIMENSION, *keep
    )


def dimension_from_raw(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Build the dimension from the raw history, shuffling full rows only once."""
    return build_dimension(canonicalize(stage_listings(raw), aliases))


def dimension_from_latest(
    snapshots: DataFrame, aliases: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build dimension rows from snapshots already known to be the latest for their listing."""
    return build_dimension(canonicalize(clean_snapshots(snapshots), aliases), keep)


def current_listings(raw: DataFrame) -> DataFrame:
    """Return one scored row per operating listing, for jobs that do not need canonical cities."""
    return with_titles_and_score(keep_operating(newest_snapshots(raw)))


def filter_located(df: DataFrame) -> DataFrame:
    """Filter to rows whose `latitude` and `longitude` are valid for distance calculations."""
    return df.filter(is_located(col("latitude"), col("longitude")))


def filter_has_hours(listings: DataFrame) -> DataFrame:
    """Select `id` and `business_hours` where hours exist. The filter is pushed down to the scan."""
    return listings.select("id", "business_hours").filter("business_hours != '[]'")


def explode_hour_blocks(listings: DataFrame) -> DataFrame:
    """Explode to one row per listing and hours block of any type, with its `open` array."""
    return listings.select("id", inline(of_column(hour_blocks, "business_hours")))


def explode_periods(listings: DataFrame) -> DataFrame:
    """Explode to one row per listing and opening `period`, keeping duplicate and malformed ones."""
    entries = explode_hour_blocks(filter_has_hours(listings)).selectExpr(
        "id", "explode(open) AS entry"
    )
    return entries.select("id", of_column(period_fields, "entry").alias("period"))


def build_hours(dimension: DataFrame) -> DataFrame:
    """Build the opening-hours table from the dimension without a shuffle."""
    periods = explode_periods(dimension).selectExpr("id AS restaurant_id", "period.*")
    return periods.withColumn("day_name", of_column(day_name, "day_of_week")).select(
        *OPENING_HOURS
    )
