"""Approximate aggregations using mergeable sketches.

Distinct counts use theta sketches, which retain the smallest hashes of a set. Unlike HyperLogLog,
their estimates are independent of row order and duplicates, and they support intersection.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
)

from bistrolake.functions.arrays import distinct_values
from bistrolake.functions.text import clean_city
from bistrolake.operators.history import with_quarter

PERCENTILES = (10, 25, 50, 75, 90, 99)
HEAVY_HITTER_COLUMNS = ("id", "name", "city")

# 2**13 hashes: at most 64 kB per sketch, with a standard error of 1.1%.
_SKETCH_BITS = 13
# Ids are hashed first because a sketch would skip the empty string.
_SKETCH_IDS = f"theta_sketch_agg(xxhash64(id), {_SKETCH_BITS})"
_MERGE_SKETCHES = f"theta_union_agg(sketch, {_SKETCH_BITS})"


def city_quarter_sketches(raw: DataFrame) -> DataFrame:
    """Compute `n_rows` and a theta `sketch` of listing ids per cleaned city and quarter."""
    partial_sketches = (
        with_quarter(raw.filter("city IS NOT NULL AND ingestion_timestamp IS NOT NULL"))
        .withColumn("task_group", _task_group())
        .groupBy("city", "quarter_start", "task_group")
        .agg(expr("count(*) AS n_rows"), expr(f"{_SKETCH_IDS} AS sketch"))
    )
    return partial_sketches.groupBy(
        clean_city(col("city")).alias("city"), "quarter_start"
    ).agg(expr("sum(n_rows) AS n_rows"), expr(f"{_MERGE_SKETCHES} AS sketch"))


def estimate_distinct_listings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listings from sketches by city and quarter, with subtotals and a total."""
    grouping_level = (
        "elt(int(grouping_id()) + 1, 'city_quarter', 'city', 'quarter', 'all')"
    )
    return (
        sketches.cube("city", "quarter_start")
        .agg(
            expr(f"{grouping_level} AS grouped_by"),
            expr("sum(n_rows) AS n_rows"),
            expr(f"theta_sketch_estimate({_MERGE_SKETCHES}) AS approx_listings"),
        )
        .select("grouped_by", "city", "quarter_start", "n_rows", "approx_listings")
    )


def estimate_quarter_overlap(raw: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of listing ids for each pair of quarters."""
    quarters = (
        with_quarter(raw.filter("ingestion_timestamp IS NOT NULL"))
        .withColumn("task_group", _task_group())
        .groupBy("quarter_start", "task_group")
        .agg(expr(f"{_SKETCH_IDS} AS sketch"))
        .groupBy("quarter_start")
        .agg(expr(f"{_MERGE_SKETCHES} AS sketch"))
    )
    # An unpartitioned window is safe here: there is only one sketch per calendar quarter.
    preceding = Window.orderBy("quarter_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    union_size = f"theta_sketch_estimate(theta_union(a.sketch, sketch, {_SKETCH_BITS}))"
    intersection_size = "theta_sketch_estimate(theta_intersection(a.sketch, sketch))"
    return (
        quarters.withColumn(
            "earlier", collect_list(struct(*quarters.columns)).over(preceding)
        )
        .selectExpr("quarter_start", "sketch", "explode(earlier) AS a")
        .selectExpr(
            "a.quarter_start AS quarter_a",
            "quarter_start AS quarter_b",
            f"{union_size} AS approx_either",
            f"least({intersection_size}, {union_size}) AS approx_both",
        )
    )


def estimate_score_quantiles(
    listings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate popularity score percentiles per category, with a rank error of at most 0.1%."""
    category = explode(distinct_values(col("category_titles"))).alias("category")
    scores = percentile_approx(
        "popularity_score", [pct / 100 for pct in percentiles], 1000
    )
    scores_by_percentile = map_from_arrays(array(*map(lit, percentiles)), "scores")
    return (
        listings.filter("popularity_score IS NOT NULL")
        .select(category, "popularity_score")
        .groupBy("category")
        .agg(expr("count(*) AS n_listings"), scores.alias("scores"))
        .select("*", explode(scores_by_percentile).alias("pct", "approx_score"))
        .select("category", "pct", "n_listings", "approx_score")
    )


def find_frequent_values(
    raw: DataFrame,
    columns: Sequence[str] = HEAVY_HITTER_COLUMNS,
    min_support: float = 0.002,
) -> DataFrame:
    """Find string values that occur in more than a `min_support` fraction of rows, in one pass.

    Frequencies are overestimated by less than `min_support / 4`, so a cutoff of
    `0.75 * min_support` has no false negatives and excludes all values below `min_support / 2`.
    """
    max_tracked = round(12 / min_support)
    top_k = round(2 / min_support)
    sketch_sql = f"approx_top_k_accumulate(value, {max_tracked}) FILTER (WHERE value IS NOT NULL)"
    return (
        raw.unpivot([], list(columns), "column_name", "value")
        .withColumn("task_group", _task_group())
        .groupBy("column_name", "task_group")
        .agg(expr("count(*) AS n_rows"), expr(f"{sketch_sql} AS summary"))
        .groupBy("column_name")
        .agg(
            expr("sum(n_rows) AS n_total"),
            expr(f"approx_top_k_combine(summary, {max_tracked}) AS summary"),
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(summary, {top_k}))")
        .filter(f"count > n_total * {0.75 * min_support}D")
        .selectExpr(
            "column_name", "item AS frequent_value", "count AS approx_rows", "n_total"
        )
    )


def _task_group() -> Column:
    """Bucket partitions for a two-stage merge, so no task gets a sketch from every scan task."""
    return expr("spark_partition_id() DIV 256")
