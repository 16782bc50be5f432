"""Forward-fill missing values in each listing's latest snapshot from older snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bistrolake.operators.curation import SNAPSHOT_ORDER, drop_null_keys
from bistrolake.sources.schemas import ADDRESS, COORDINATES, RAW_LISTINGS

# Maps each field to its columns and the SQL predicate that checks whether it is populated.
_FIELDS = {
    "name": (["name"], "name IS NOT NULL"),
    "rating": (["rating"], "rating IS NOT NULL"),
    "review_count": (["review_count"], "review_count IS NOT NULL"),
    "price": (["price"], "price IS NOT NULL"),
    "categories": (["categories"], "categories NOT IN ('[]', 'null')"),
    "coordinates": (
        list(COORDINATES),
        "latitude IS NOT NULL AND longitude IS NOT NULL",
    ),
    "is_closed": (["is_closed"], "is_closed IS NOT NULL"),
    "location": (list(ADDRESS), "city IS NOT NULL"),
    "transactions": (["transactions"], "transactions IS NOT NULL"),
    "business_hours": (["business_hours"], "business_hours NOT IN ('[]', 'null')"),
}


def fill_gaps(raw: DataFrame) -> DataFrame:
    """Return each listing's latest snapshot with missing fields forward-filled.

    All columns of a field come from the latest row in which it is populated. `filled` lists the
    fields taken from older rows. Empty strings and invalid values do not count as missing.
    A single partial aggregation means that even a hot key shuffles only one row per task.
    """
    order_key = f"struct({', '.join(SNAPSHOT_ORDER)})"
    field_aggs = [
        f"max_by(struct({', '.join(columns)}, {order_key} AS age), struct(({is_populated}) IS TRUE, {order_key}))"
        f" AS from_{field}"
        for field, (columns, is_populated) in _FIELDS.items()
    ]
    value_columns = [
        f"from_{field}.{name}"
        for field, (columns, _) in _FIELDS.items()
        for name in columns
    ]
    filled_fields = ", ".join(
        f"IF(from_{field}.age != newest, '{field}', NULL)" for field in _FIELDS
    )
    return (
        drop_null_keys(raw, ["id"])
        .groupBy("id")
        .agg(expr(f"max({order_key}) AS newest"), *map(expr, field_aggs))
        .selectExpr(
            "id",
            "newest.*",
            *value_columns,
            f"array_compact(array({filled_fields})) AS filled",
        )
        .select(*RAW_LISTINGS, "filled")
    )
