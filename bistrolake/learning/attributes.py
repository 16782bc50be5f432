"""Predict missing price tiers and categories for listings.

Both predictors return `labels`, the listing's actual values, and `predicted`, an out-of-fold
prediction that never depends on the listing's own labels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    transform,
)

from bistrolake.functions.arrays import distinct_values
from bistrolake.functions.hours import usable_periods
from bistrolake.functions.listing import price_tier
from bistrolake.functions.text import tokenize_name
from bistrolake.learning.naive_bayes import predict_out_of_fold


def predict_price_tiers(listings: DataFrame) -> DataFrame:
    """Predict the price tier from categories, services offered and the earliest opening hour."""
    earliest_opening = array_min(usable_periods(col("business_hours"))["start_time"])
    # The first category is the most informative, so it is encoded as a separate feature.
    category_features = transform(
        array_distinct(array_compact("category_titles")),
        lambda title, index: _format_feature(
            "category", concat_ws(":", index == 0, title)
        ),
    )
    operating_features = array(
        _format_feature("services", distinct_values(col("transactions"))),
        _format_feature("opens", floor(earliest_opening / 3600)),
    )
    labels = array_compact(array(price_tier(col("price"))))
    features = concat(category_features, operating_features)
    examples_df = listings.select(
        "id", features.alias("features"), labels.alias("labels")
    )
    return predict_out_of_fold(examples_df)


def predict_categories(listings: DataFrame) -> DataFrame:
    """Predict a category title for each listing with a name, using only its name tokens."""
    examples_df = listings.filter("name IS NOT NULL").select(
        "id",
        array_distinct(tokenize_name(col("name"))).alias("features"),
        distinct_values(col("category_titles")).alias("labels"),
    )
    return predict_out_of_fold(examples_df)


def _format_feature(name: str, value: Column) -> Column:
    return concat_ws(":", lit(name), value)
