"""Search page queries: filters, ranked results, KPIs and facet options."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    asc,
    col,
    concat,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
)

from bistrolake.functions.arrays import distinct_values
from bistrolake.functions.display import (
    format_mean,
    label_transaction,
    label_transactions,
    format_result_subtitle,
)
from bistrolake.functions.hours import covers_moment, day_number, is_usable
from bistrolake.functions.listing import popularity_order
from bistrolake.primitives.ordered import number_rows

# Default time when only a day is selected: 19:00, in seconds since midnight.
DEFAULT_TIME = 19 * 3600

RESULT_COLUMNS = (
    "id",
    "name",
    "city",
    "category_titles",
    "transactions",
    "price",
    "rating",
    "review_count",
    "popularity_score",
    "zip_code",
)

# Maps each facet to a SQL expression for a dimension row's array of values.
FACETS = {
    "city": "array(city)",
    "category": "category_titles",
    "transaction": "transactions",
}


def filter_cities(dimension: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    """Keep rows that exactly match one of `cities`. An empty selection keeps all rows."""
    return dimension.filter(col("city").isin(*cities)) if cities else dimension


def filter_categories(dimension: DataFrame, titles: Sequence[str] | None) -> DataFrame:
    """Keep rows with any of the category `titles`. An empty selection keeps all rows."""
    return _filter_contains_any(dimension, "category_titles", titles)


def filter_transactions(dimension: DataFrame, codes: Sequence[str] | None) -> DataFrame:
    """Keep rows with any of the transaction `codes`. An empty selection keeps all rows."""
    return _filter_contains_any(dimension, "transactions", codes)


def _filter_contains_any(
    df: DataFrame, column: str, values: Sequence[str] | None
) -> DataFrame:
    return df.filter(arrays_overlap(column, array(*map(lit, values)))) if values else df


def filter_hours_by_day(hours: DataFrame, day: str) -> DataFrame:
    """Keep opening periods listed for the named weekday."""
    return hours.filter(col("day_of_week") == day_number(lit(day)))


def filter_periods_covering(
    hours: DataFrame, day: str, at_time: int, carry_overnight: bool = False
) -> DataFrame:
    """Keep opening periods covering a day and time. See `covers_moment` for the overnight modes."""
    periods = hours if carry_overnight else filter_hours_by_day(hours, day)
    period = struct("day_of_week", "start_time", "end_time", "is_overnight")
    is_open = covers_moment(period, day_number(lit(day)), lit(at_time), carry_overnight)
    return periods.filter(is_usable(period) & is_open)


def filter_open_at(
    dimension: DataFrame,
    hours: DataFrame,
    day: str,
    at_time: int,
    carry_overnight: bool = False,
) -> DataFrame:
    """Keep restaurants open at the given day and time, without adding or removing duplicates."""
    open_periods = filter_periods_covering(hours, day, at_time, carry_overnight)
    return dimension.join(
        open_periods.selectExpr("restaurant_id AS id"), "id", "left_semi"
    )


def search(
    dimension: DataFrame,
    hours: DataFrame,
    cities: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    transactions: Sequence[str] | None = None,
    day: str | None = None,
    at_time: int | None = None,
    carry_overnight: bool = False,
) -> DataFrame:
    """Return dimension rows matching all given filters. `hours` is read only if `day` is set."""
    matches = filter_cities(dimension, cities)
    matches = filter_transactions(filter_categories(matches, categories), transactions)
    if day is None:
        return matches
    return filter_open_at(
        matches,
        hours,
        day,
        DEFAULT_TIME if at_time is None else at_time,
        carry_overnight,
    )


def result_order() -> list[Column]:
    """Return the result sort order. City breaks ties between rows from a duplicate alias key."""
    return [*popularity_order(), asc("city")]


def build_result_table(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` and display columns, mapping transaction codes to labels."""
    results = matches.selectExpr(*keep, *RESULT_COLUMNS)
    return results.withColumn("transactions", label_transactions(col("transactions")))


def rank_by_popularity(matches: DataFrame, limit: int | None = None) -> DataFrame:
    """Number rows in `result_order` as `row_pos`. With a `limit`, only the top rows are sorted."""
    if limit is not None:
        matches = matches.orderBy(*result_order()).limit(limit)
    return number_rows(matches, result_order(), "row_pos")


def get_listing_at_position(matches: DataFrame, position: int) -> DataFrame:
    """Return the ranked result at a zero-based `position`, or no rows if it is out of range."""
    return rank_by_popularity(matches).filter(
        f"row_pos = try_cast('{position:d}' AS bigint)"
    )


def lookup_listing(dimension: DataFrame, listing_id: Column | str) -> DataFrame:
    """Return a single dimension row for `listing_id`, if one exists."""
    return dimension.filter(col("id") == listing_id).orderBy("city").limit(1)


def average_scores() -> list[Column]:
    """Return aggregate expressions for the unweighted mean rating and popularity."""
    return [
        expr("avg(rating) AS avg_rating"),
        expr("avg(popularity_score) AS avg_popularity"),
    ]


def count_distinct_cities() -> Column:
    """Return an aggregate expression for the exact number of distinct cities."""
    return expr("count(DISTINCT city) AS n_cities")


def match_counts(dimension: DataFrame) -> list[Column]:
    """Return aggregate expressions for the match count and the total `dimension` row count."""
    return [
        expr("count(id) AS n_matches"),
        dimension.groupBy().count().scalar().alias("n_total"),
    ]


def compute_kpis(
    matches: DataFrame, dimension: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute search result KPIs. Null-id rows are placeholders that preserve empty groups."""
    return matches.groupBy(*by).agg(
        *match_counts(dimension), *average_scores(), count_distinct_cities()
    )


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Add display strings to the output of `compute_kpis`."""
    return kpis.withColumns(
        {
            "subtitle": format_result_subtitle(col("n_matches"), col("n_total")),
            "rating_text": format_mean(col("avg_rating"), 2),
            "popularity_text": format_mean(col("avg_popularity"), 1),
        }
    )


def facet_tags(facet: str, values: Column) -> Column:
    """Convert an array's distinct non-null `values` to structs of `facet` and `facet_value`."""
    facet_col = lit(facet).alias("facet")
    return transform(
        distinct_values(values), lambda v: struct(facet_col, v.alias("facet_value"))
    )


@cache
def row_tags(facets: tuple[str, ...] = tuple(FACETS)) -> Column:
    """Concatenate a dimension row's `facet_tags` for the given facets."""
    return concat(*(facet_tags(facet, expr(FACETS[facet])) for facet in facets))


def build_facet_options(
    dimension: DataFrame, facets: Sequence[str] = tuple(FACETS)
) -> DataFrame:
    """Return each facet's options with display labels, numbered in value order."""
    options = dimension.select(inline(row_tags(tuple(facets)))).distinct()
    value = col("facet_value")
    label = when(col("facet") == "transaction", label_transaction(value)).otherwise(
        value
    )
    numbered = number_rows(options, ["facet_value"], "sort_pos", by=["facet"])
    return numbered.select("facet", "facet_value", label.alias("label"), "sort_pos")
