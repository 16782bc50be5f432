"""Evaluate a table of saved searches in a single pass over the dimension.

Searches are indexed by the values of their first active filter, so each restaurant joins only to
searches indexed by one of its own values. Searches with no list filter are indexed by a wildcard
tag shared by all restaurants.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    desc,
    exists,
    expr,
    size,
    struct,
    when,
)

from bistrolake.functions.hours import (
    covers_moment,
    day_number,
    is_usable,
    usable_periods,
)
from bistrolake.functions.reuse import of_column
from bistrolake.operators.search import (
    DEFAULT_TIME,
    average_scores,
    count_distinct_cities,
    facet_tags,
    format_kpis,
    compute_kpis,
    match_counts,
    result_order,
    row_tags,
)
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.ordered import (
    number_rows,
    number_selected_rows,
    range_partition_sorted,
)
from bistrolake.sources.scratch import materialize, materialize_as_table

# Maps each facet to its saved search filter column, most selective first.
_FACET_FILTER_COLUMNS = {
    "city": "cities",
    "category": "categories",
    "transaction": "transactions",
}
_WILDCARD_TAGS = "array(named_struct('facet', 'any', 'facet_value', ''))"


def saved_search_results(dimension: DataFrame, searches: DataFrame) -> DataFrame:
    """Return all ranked results for each search."""
    columns = ["id", "name", "city", "popularity_score"]
    return _rank_matches(_build_profiles(dimension, columns), searches, columns)


def get_full_results(
    dimension: DataFrame, hours: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return each search's full dimension rows with `row_pos`, using `hours` for opening times."""
    columns = dimension.drop("categories", "business_hours").columns
    period = struct("day_of_week", "start_time", "end_time", "is_overnight")
    periods = hours.filter(is_usable(period)).groupBy(expr("restaurant_id AS id"))
    with_hours = dimension.join(
        periods.agg(collect_set(period).alias("listed")), "id", "left"
    )
    profiles = _build_profiles(with_hours, columns, periods=col("listed"))
    return materialize_as_table(_rank_matches(profiles, searches, columns))


def compute_page_metrics(
    found: DataFrame,
    dimension: DataFrame,
    searches: DataFrame,
    markers: DataFrame,
    choices: DataFrame,
) -> DataFrame:
    """Compute each search's KPIs and selected restaurant from the output of `get_full_results`."""
    with_placeholders = found.unionByName(
        searches.select("search_id"), allowMissingColumns=True
    )
    kpis = with_placeholders.groupBy("search_id").agg(
        *match_counts(dimension),
        *average_scores(),
        count_distinct_cities(),
        expr("min(IF(row_pos = 0, id, NULL)) AS top_id"),
        expr("max(ingestion_timestamp) AS newest_at"),
    )
    selected_positions = searches.selectExpr("search_id", "selected_row AS row_pos")
    selected = found.join(selected_positions, selected_positions.columns).select(
        "search_id", "id"
    )
    selected_locations = dimension.join(selected, "id").select(
        "search_id", "id", "latitude", "longitude"
    )
    return (
        kpis.join(markers.groupBy("search_id").count(), "search_id", "left")
        .join(selected_locations.distinct(), "search_id", "left")
        .withColumnsRenamed({"count": "n_markers", "id": "selected_id"})
        .fillna({"n_markers": 0})
        .withColumn("n_choices", choices.groupBy().count().scalar())
    )


def saved_search_kpis(dimension: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute KPIs for every search, including those with no matches."""
    columns = ["id", "city", "rating", "popularity_score"]
    profiles = materialize(_build_profiles(dimension, columns))
    matches = _match_profiles(profiles, _build_filters(searches)).select(
        "search_id", *columns
    )
    with_placeholders = matches.unionByName(
        searches.select("search_id"), allowMissingColumns=True
    )
    return format_kpis(compute_kpis(with_placeholders, profiles, by=["search_id"]))


def saved_search_facet_counts(dimension: DataFrame, searches: DataFrame) -> DataFrame:
    """Count restaurants per search and facet value, applying all filters except that facet's."""
    restaurants = (
        _build_profiles(dimension, ["id"])
        .groupBy("id")
        .agg(
            expr("array_distinct(flatten(collect_list(tags))) AS tags"),
            expr("first(periods) AS periods"),
        )
    )
    facets = ", ".join(f"'{facet}'" for facet in _FACET_FILTER_COLUMNS)
    relaxed_tags = (
        f"transform(wanted, (tags, i) -> IF(i = lifted, {_WILDCARD_TAGS}, tags))"
    )
    relaxed_filters = (
        _build_filters(searches)
        .selectExpr("*", f"posexplode(array({facets})) AS (lifted, counted_facet)")
        .withColumn("selected", expr("wanted[lifted]"))
        .withColumn("wanted", expr(relaxed_tags))
    )
    return (
        _match_profiles(restaurants, relaxed_filters)
        .selectExpr("search_id", "counted_facet", "selected", "explode(tags) AS choice")
        .filter("choice.facet = counted_facet")
        .groupBy("search_id", "choice.facet", "choice.facet_value")
        .agg(
            expr("count(*) AS n_restaurants"),
            expr("bool_or(array_contains(selected, choice)) AS is_selected"),
        )
    )


def selected_listings(dimension: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the restaurant at `selected_row` for each search with a selection.

    To avoid a full sort, cumulative match counts per score identify the selected row's score,
    and only rows tied on that score are sorted.
    """
    output_columns = ["id", "name", "latitude", "longitude"]
    profiles = materialize(
        _build_profiles(dimension, [*output_columns, "city", "popularity_score"])
    )
    matches = _match_profiles(
        profiles, _build_filters(searches.filter("selected_row >= 0"))
    ).selectExpr(
        "search_id",
        "selected_row",
        *output_columns,
        "city",
        "struct(popularity_score) AS score",
    )
    score_window = Window.partitionBy("search_id").orderBy(desc("score"))
    selected_scores = (
        matches.groupBy("search_id", "selected_row", "score")
        .count()
        .withColumn("through", F.sum("count").over(score_window))
        .filter("selected_row >= through - count AND selected_row < through")
        .selectExpr(
            "search_id", "score", "selected_row - (through - count) AS picked_tie"
        )
    )
    tied = skew_join(matches, selected_scores, ["search_id", "score"])
    selected = number_rows(tied, ["id", "city"], "tie", by=["search_id"]).filter(
        "tie = picked_tie"
    )
    return (
        searches.filter("selected_row IS NOT NULL")
        .join(selected.select("search_id", *output_columns), "search_id", "left")
        .selectExpr(
            "search_id", "selected_row", "id IS NOT NULL AS found", *output_columns
        )
    )


def _rank_matches(
    profiles: DataFrame, searches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Rank each search's matches using a single global sort of the profiles.

    Row numbers are assigned using positions only, so `columns` are shuffled once per restaurant
    instead of once per matching search.
    """
    ordered = range_partition_sorted(materialize(profiles), result_order())
    matches = _match_profiles(ordered, _build_filters(searches)).select(
        "search_id", "_slice", "_position"
    )
    numbered = number_selected_rows(matches, "row_pos", ["search_id"])
    results = numbered.join(ordered.select("_position", *columns), "_position")
    return results.select("search_id", "row_pos", *columns)


def _build_profiles(
    dimension: DataFrame, columns: Sequence[str], periods: Column | None = None
) -> DataFrame:
    """Select `columns` plus the `tags` and `periods` that searches filter on."""
    periods = (
        of_column(usable_periods, "business_hours") if periods is None else periods
    )
    tags = concat(row_tags(), expr(_WILDCARD_TAGS))
    return dimension.select(*columns, tags.alias("tags"), periods.alias("periods"))


def _build_filters(searches: DataFrame) -> DataFrame:
    """Build each search's per-facet filter tags (`wanted`) and opening hours filter."""

    def build_tags(facet: str, column: str) -> Column:
        return when(size(column) > 0, facet_tags(facet, col(column))).otherwise(
            expr(_WILDCARD_TAGS)
        )

    return searches.select(
        "search_id",
        "selected_row",
        array(
            *(
                build_tags(facet, column)
                for facet, column in _FACET_FILTER_COLUMNS.items()
            )
        ).alias("wanted"),
        expr("day_name IS NULL AS any_time"),
        of_column(day_number, "day_name").alias("day"),
        expr(f"coalesce(at_time, {DEFAULT_TIME}) AS at_time"),
    )


def _match_profiles(profiles: DataFrame, filters: DataFrame) -> DataFrame:
    """Join profiles to the `filters` rows they satisfy, returning one row per matching pair."""
    first_filter = f"coalesce(get(filter(wanted, tags -> tags != {_WILDCARD_TAGS}), 0), {_WILDCARD_TAGS})"
    inverted_index = (
        filters.selectExpr("*", f"{first_filter} AS indexed")
        .selectExpr("*", "posexplode(indexed) AS (position, tag)")
        .selectExpr(
            *filters.columns, "tag", "slice(indexed, 1, position) AS earlier_tags"
        )
    )
    matches_all_facets = " AND ".join(
        f"arrays_overlap(tags, wanted[{i}])" for i in range(len(_FACET_FILTER_COLUMNS))
    )
    return (
        skew_join(
            profiles.selectExpr("*", "explode_outer(tags) AS tag"),
            inverted_index,
            ["tag"],
        )
        # Keep only the first matching tag to avoid duplicates when a restaurant matches several.
        .filter(
            f"NOT arrays_overlap(tags, earlier_tags) AND {matches_all_facets}"
        ).filter(col("any_time") | of_column(_any_period_covers_time, "periods"))
    )


def _any_period_covers_time(periods: Column) -> Column:
    return exists(
        periods, lambda period: covers_moment(period, col("day"), col("at_time"))
    )
