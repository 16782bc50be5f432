"""Plain-text labels for the result table, KPIs and map."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    create_map,
    format_string,
    isnan,
    lit,
    transform,
    try_element_at,
    when,
)

from bistrolake.functions.listing import is_finite

# Display labels by transaction code.
TRANSACTION_LABELS = {
    "delivery": "Delivery",
    "pickup": "Pickup",
    "restaurant_reservation": "Reservations",
}
NO_VALUE = "–"

# Enough decimal places for the smallest double, so scientific notation is never needed.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 340


def label_transaction(
    code: Column, labels: Mapping[str, str] = TRANSACTION_LABELS
) -> Column:
    """Look up the label for a transaction code, falling back to the code itself."""
    lookup = create_map(*(lit(text) for entry in labels.items() for text in entry))
    return coalesce(try_element_at(lookup, code), code)


def label_transactions(
    codes: Column, labels: Mapping[str, str] = TRANSACTION_LABELS
) -> Column:
    """Map an array of transaction codes to labels, preserving order and duplicates."""
    return transform(codes, lambda code: label_transaction(code, labels))


def format_mean(mean: Column, decimals: int) -> Column:
    """Format a mean to a fixed number of decimal places, or as a dash if it is null."""
    # Round twice so floating-point error from the summation order cannot change how ties round.
    rounded = F.round(F.round(mean, 10), decimals)
    formatted = format_string(f"%.{decimals}f", rounded)
    return coalesce(_format_number(mean, formatted), lit(NO_VALUE))


def format_result_subtitle(n_matches: Column, n_total: Column) -> Column:
    """Format as `12 restaurants`, appending `(of 80 total)` if any were filtered out."""
    total_suffix = when(n_matches != n_total, format_string("(of %d total)", n_total))
    return concat_ws(" ", format_string("%d restaurants", n_matches), total_suffix)


def rating_line(rating: Column, review_count: Column) -> Column:
    """Format as `⭐ 4.5 (120 reviews)`, omitting any part whose value is null."""
    formatted = call_function("format_number", rating, lit(_FULL_PRECISION_FORMAT))
    rating_text = concat(lit("⭐ "), _format_number(rating, formatted))
    reviews_text = concat(lit("("), review_count.cast("string"), lit(" reviews)"))
    return concat_ws(" ", rating_text, reviews_text)


def _format_number(number: Column, formatted: Column) -> Column:
    """Return `formatted` for a finite number, else `nan`, `inf` or `-inf`. Null stays null."""
    fallback = (
        when(isnan(number), "nan").when(number > 0, "inf").when(number < 0, "-inf")
    )
    return when(is_finite(number), formatted).otherwise(fallback)
