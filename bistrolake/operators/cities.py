"""Find missing and invalid entries in the manually maintained city alias and known-city lookups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from bistrolake.functions.text import clean_city
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.ranking import top_k_per_group
from bistrolake.sources.scratch import materialize_as_table


def city_spellings(raw: DataFrame) -> DataFrame:
    """Return each raw city spelling with its cleaned form and row count."""
    spellings = raw.filter("city IS NOT NULL").groupBy(expr("city AS city_raw")).count()
    city = clean_city(col("city_raw")).alias("city")
    return spellings.select("city_raw", city, expr("count AS n_rows"))


def filter_unknown_cities(df: DataFrame, known_cities: DataFrame) -> DataFrame:
    """Return rows with a non-null city that has no exact match in `known_cities`."""
    return skew_join(df.filter("city IS NOT NULL"), known_cities, ["city"], "left_anti")


def unknown_city_review(dimension: DataFrame, known_cities: DataFrame) -> DataFrame:
    """Report statistics for each unknown city in the dimension, to help extend the lookups."""
    spellings = (
        filter_unknown_cities(dimension, known_cities)
        .groupBy("city", "city_raw")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT id) AS n_listings"),
            expr("max(ingestion_timestamp) AS last_seen"),
        )
    )
    # Each listing has one spelling, so the distinct counts are additive.
    return spellings.groupBy("city").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_listings) AS n_listings"),
        expr("count(*) AS n_spellings"),
        expr("min_by(city_raw, struct(-n_rows, city_raw)) AS top_spelling"),
        expr("max(last_seen) AS last_seen"),
    )


def suggest_aliases(
    review: DataFrame, known_cities: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Match each city under review to the closest known city within `max_edits`, ignoring case.

    An edit changes the length by at most one, so only names of similar length are compared.
    """
    lengths_sql = f"sequence(length(lower(city)) - {max_edits}, length(lower(city)) + {max_edits})"
    known = known_cities.distinct().selectExpr(
        "city AS known", f"explode({lengths_sql}) AS length"
    )
    unknown = review.selectExpr(
        "city AS raw_city", "n_listings", "nullif(length(lower(city)), 0) AS length"
    )
    edit_distance_sql = (
        f"nullif(levenshtein(lower(raw_city), lower(known), {max_edits}), -1)"
    )
    matches_by_distance = (
        skew_join(unknown, known, ["length"], "left")
        .selectExpr("*", f"{edit_distance_sql} AS edit_distance")
        .groupBy("raw_city", "n_listings", "edit_distance")
        .agg(
            expr("min(IF(edit_distance IS NULL, NULL, known)) AS canonical_city"),
            expr("count(edit_distance) AS n_tied"),
        )
    )
    best_matches = top_k_per_group(
        matches_by_distance, ["raw_city"], [asc_nulls_last("edit_distance")], 1
    )
    return best_matches.select(
        "raw_city", "n_listings", "canonical_city", "edit_distance", "n_tied"
    )


def infer_confident_aliases(
    dimension: DataFrame, aliases: DataFrame, known_cities: DataFrame
) -> DataFrame:
    """Return new alias rows for unknown cities that have a unique best match within one edit."""
    suggestions = suggest_aliases(
        unknown_city_review(dimension, known_cities), known_cities, 1
    )
    unique_matches = suggestions.filter("n_tied = 1").select(
        "raw_city", "canonical_city"
    )
    return unique_matches.join(aliases, "raw_city", "left_anti")


def compare_city_counts(
    before: DataFrame, after: DataFrame, new_aliases: DataFrame, known_cities: DataFrame
) -> DataFrame:
    """Compare two dimensions' row counts per city, with each city's new alias and warning flag."""
    combined = before.selectExpr("city", "false AS is_after").union(
        after.selectExpr("city", "true")
    )
    return (
        combined.groupBy("city")
        .agg(
            expr("count_if(NOT is_after) AS n_before"),
            expr("count_if(is_after) AS n_after"),
        )
        .join(new_aliases.toDF("city", "mapped_to"), "city", "left")
        .join(
            known_cities.selectExpr("city", "true AS is_known").distinct(),
            "city",
            "left",
        )
        .withColumn(
            "still_warns", expr("n_after > 0 AND city IS NOT NULL AND is_known IS NULL")
        )
        .drop("is_known")
    )


def audit_aliases(
    aliases: DataFrame, known_cities: DataFrame, staged: DataFrame
) -> DataFrame:
    """Report duplicates, conflicts, chains, unknown targets and usage for each alias key."""
    key_flags = aliases.selectExpr(
        "raw_city AS canonical_city", "true AS is_key"
    ).distinct()
    known_flags = known_cities.selectExpr(
        "city AS canonical_city", "true AS is_known"
    ).distinct()
    alias_rows = aliases.filter("raw_city IS NOT NULL")
    for flags in (key_flags, known_flags):
        alias_rows = skew_join(alias_rows, flags, ["canonical_city"], "left")
    audited = alias_rows.groupBy("raw_city").agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT canonical_city) AS n_targets"),
        expr("count_if(is_key AND canonical_city != raw_city) > 0 AS is_chained"),
        expr("count(canonical_city) > count(is_known) AS has_unknown_target"),
    )
    return _with_usage(audited, staged).selectExpr(
        "*", "n_listings * (n_rows - 1) AS n_extra_rows"
    )


def resolve_alias_chains(aliases: DataFrame, staged: DataFrame) -> DataFrame:
    """Resolve each alias key transitively to its final city, or flag that it leads to a cycle.

    Each iteration quadruples the path length. A chain of any length implies chains of all shorter
    lengths, so once an iteration resolves no new paths, the remaining ones must lead to cycles.
    """
    paths = materialize_as_table(
        aliases.filter("raw_city IS NOT NULL")
        .groupBy("raw_city")
        .agg(expr("min(nullif(canonical_city, raw_city)) AS link"))
        .selectExpr(
            "raw_city",
            "coalesce(link, raw_city) AS reached",
            "IF(link IS NULL, 0L, 1L) AS n_hops",
            "link IS NOT NULL AS is_open",
        )
    )
    prev_n_unresolved = None
    n_unresolved = paths.filter("is_open").count()
    while n_unresolved not in (0, prev_n_unresolved):
        paths = materialize_as_table(_double_alias_paths(_double_alias_paths(paths)))
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.filter("is_open").count()
    resolved = paths.selectExpr(
        "raw_city",
        "IF(is_open, NULL, reached) AS final_city",
        "CAST(IF(is_open, NULL, n_hops) AS int) AS n_hops",
        "is_open AS has_cycle",
    )
    return _with_usage(resolved, staged)


def _double_alias_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with the path that starts at its endpoint (pointer jumping)."""
    next_paths = paths.selectExpr(
        "raw_city AS reached", "struct(reached, n_hops, is_open) AS next"
    )
    return skew_join(paths, next_paths, ["reached"], "left").selectExpr(
        "raw_city",
        "coalesce(next.reached, reached) AS reached",
        "n_hops + coalesce(next.n_hops, 0) AS n_hops",
        "coalesce(next.is_open, false) AS is_open",
    )


def _with_usage(alias_summary: DataFrame, staged: DataFrame) -> DataFrame:
    """Add `n_listings`, the number of staged listings whose cleaned city equals `raw_city`."""
    listing_counts = staged.groupBy(expr("city AS raw_city")).count()
    joined = alias_summary.join(listing_counts, "raw_city", "left")
    return joined.selectExpr(*alias_summary.columns, "coalesce(count, 0) AS n_listings")
