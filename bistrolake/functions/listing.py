"""Attributes derived from a listing snapshot."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    desc_nulls_last,
    expr,
    length,
    lit,
    log,
    when,
)

from bistrolake.functions.json_text import parse_json

UNKNOWN_PRICE = "Unknown"
PRICE_TIERS = ("$", "$$", "$$$", "$$$$")
RATING_RANGE = (0, 5)


def default_price(price: Column) -> Column:
    """Replace a null price with `UNKNOWN_PRICE`. Empty strings are preserved."""
    return coalesce(price, lit(UNKNOWN_PRICE))


def price_tier(price: Column) -> Column:
    """Map `$` through `$$$$` to tiers 1 through 4, and anything else to null."""
    return when(price.isin(*PRICE_TIERS), length(price))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def is_invalid_rating(rating: Column) -> Column:
    """Check whether a rating is out of range or NaN. Returns null for a null rating."""
    return ~rating.between(*RATING_RANGE)


def popularity_score(rating: Column, review_count: Column) -> Column:
    """Weight the rating by the log of the review count, rounded to three decimal places.

    This ranks many good reviews above a few perfect ones. Returns null for invalid inputs.
    """
    score = F.round(rating * log(review_count + 1.0), 3)
    return when(is_finite(rating) & (review_count >= 0), score)


def popularity_order() -> list[Column]:
    """Return the listing sort order: popularity descending, nulls last, ties broken by `id`."""
    return [desc_nulls_last("popularity_score"), asc("id")]


def popularity_key() -> Column:
    """Return a struct sort key whose minimum is the first listing in `popularity_order`."""
    return expr(
        "struct(popularity_score IS NULL AS unscored, -popularity_score AS negated, id)"
    )


def category_titles(categories: Column) -> Column:
    """Extract the titles from a JSON array, in order; empty if the input is not a JSON array."""
    return coalesce(
        parse_json(categories, "array<struct<title:string>>")["title"], array()
    )
