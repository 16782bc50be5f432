"""Data quality checks for fetched listings, the raw table and the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    size,
    when,
)

from bistrolake.functions.dates import utc_quarter
from bistrolake.functions.hours import DAY_NAMES
from bistrolake.functions.json_text import is_json_array_or_null
from bistrolake.functions.listing import RATING_RANGE, is_invalid_rating
from bistrolake.operators import quality
from bistrolake.operators.quality import TableChecks
from bistrolake.sources.schemas import RAW_LISTINGS

PROFILED_COLUMNS = (
    "id",
    "name",
    "rating",
    "review_count",
    "price",
    "is_closed",
    "address1",
    "city",
    "zip_code",
    "categories",
    "business_hours",
)


def raw_checks(raw: DataFrame) -> TableChecks:
    """Build the checks that gate the marts: non-empty table, no missing ids, ratings in range."""
    checks = [
        quality.check_row_count(),
        quality.check_missing_count("id"),
        quality.check_invalid_percent("rating", *RATING_RANGE),
    ]
    return TableChecks("raw", raw, checks)


def dimension_checks(dimension: DataFrame, known_cities: DataFrame) -> TableChecks:
    """Build the quality checks for the restaurant dimension."""
    required_columns = ("id", "rating", "popularity_score", "is_closed", "city")
    checks = [
        quality.check_unique("id"),
        *map(quality.check_not_null, required_columns),
        quality.check_known_values("city", known_cities),
    ]
    return TableChecks("dimension", dimension, checks)


def hours_checks(hours: DataFrame, dimension: DataFrame) -> TableChecks:
    """Build the quality checks for the opening-hours table."""
    checks = [
        quality.check_not_null("restaurant_id"),
        quality.check_not_null("day_of_week"),
        quality.check_foreign_key("restaurant_id", dimension, "id"),
        quality.check_accepted_values("day_of_week", range(len(DAY_NAMES))),
    ]
    return TableChecks("hours", hours, checks)


def mart_report(
    dimension: DataFrame, hours: DataFrame, known_cities: DataFrame
) -> DataFrame:
    """Return the results of all quality checks on both marts."""
    dimension_report = dimension_checks(dimension, known_cities).report()
    return dimension_report.unionByName(hours_checks(hours, dimension).report())


def mart_violations(
    dimension: DataFrame, hours: DataFrame, known_cities: DataFrame
) -> DataFrame:
    """Return the restaurants that violate each non-passing check in `mart_report`."""
    dimension_violations = dimension_checks(dimension, known_cities).offenders("id")
    return dimension_violations.unionByName(
        hours_checks(hours, dimension).offenders("restaurant_id")
    )


def would_fail_raw_gate(listing_id: Column, rating: Column) -> Column:
    """Return whether loading a listing would make `raw_checks` fail. Never null."""
    return coalesce(listing_id.isNull() | is_invalid_rating(rating), lit(False))


def violation_counts(listings: Column) -> list[Column]:
    """Count rows, missing ids and invalid ratings in an array of structs with `id` and `rating`."""
    invalid_listings = F.filter(
        listings, lambda listing: is_invalid_rating(listing["rating"])
    )
    return [
        size(listings).alias("n_rows"),
        size(F.filter(listings, lambda listing: listing["id"].isNull())).alias(
            "n_missing_id"
        ),
        size(invalid_listings).alias("n_invalid_rating"),
    ]


def validate_fetches(counts: DataFrame, by: str) -> DataFrame:
    """Sum `violation_counts` per group and apply the raw quality gate to each group separately."""
    count_columns = ("n_rows", "n_missing_id", "n_invalid_rating")
    pass_condition = "n_rows > 0 AND n_missing_id = 0 AND n_invalid_rating = 0"
    return (
        counts.groupBy(by)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .select(
            "*",
            quality.percent_of(col("n_invalid_rating"), col("n_rows")).alias(
                "invalid_percent"
            ),
            expr(f"IF({pass_condition}, 'pass', 'fail') AS status"),
        )
    )


def with_violations(raw: DataFrame) -> DataFrame:
    """Add `faults`, the names of the rules that each raw row violates; empty for valid rows."""
    rules = {
        "rating": is_invalid_rating(col("rating")),
        "review_count": expr("review_count < 0"),
        "coordinates": expr("abs(latitude) > 90 OR abs(longitude) > 180"),
        "ingestion_timestamp": isnull("ingestion_timestamp"),
        "categories": ~is_json_array_or_null(col("categories")),
        "business_hours": ~is_json_array_or_null(col("business_hours")),
    }
    violations = [when(is_violated, name) for name, is_violated in rules.items()]
    return raw.withColumn("faults", array_compact(array(*violations)))


def column_profile(raw: DataFrame) -> DataFrame:
    """Count rows, nulls, empty values and exact distinct values per quarter and profiled column."""

    def cast_to_string(name: str) -> str:
        # Adding zero normalizes -0.0 to 0.0, so that both cast to the same string.
        value = f"{name} + 0D" if RAW_LISTINGS[name] == "double" else name
        return f"CAST({value} AS string) AS {name}"

    unpivoted = (
        raw.withColumn("quarter_start", utc_quarter(col("ingestion_timestamp")))
        .selectExpr("quarter_start", *map(cast_to_string, PROFILED_COLUMNS))
        .unpivot("quarter_start", PROFILED_COLUMNS, "column_name", "value")
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("quarter_start", "column_name")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(IF(value IS NULL, count, 0)) AS n_null"),
            expr("sum(IF(value IN ('', '[]'), count, 0)) AS n_empty"),
            expr("count(value) AS n_distinct"),
        )
    )
