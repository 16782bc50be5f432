"""Restaurant market aggregations. All functions expect one row per listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from bistrolake.functions.arrays import distinct_values
from bistrolake.functions.listing import popularity_key, popularity_order
from bistrolake.functions.text import fold_name
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.ranking import top_k_per_group
from bistrolake.sources.scratch import materialize


def top_per_city_category(restaurants: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the `top_k` most popular restaurants per city and category, with the group size."""
    group_keys = ["city", "category"]
    output_columns = ["id", "name", "price", "popularity_score"]
    category = explode(distinct_values(col("category_titles"))).alias("category")
    scored = restaurants.filter("city IS NOT NULL AND popularity_score IS NOT NULL")
    candidates = materialize(scored.select("city", category, *output_columns))
    group_counts = candidates.groupBy(*group_keys).agg(expr("count(*) AS n_competing"))
    top_ranked = top_k_per_group(candidates, group_keys, popularity_order(), top_k)
    return top_ranked.join(group_counts, group_keys).select(
        *group_keys, "place", *output_columns, "n_competing"
    )


def city_price_summary(restaurants: DataFrame) -> DataFrame:
    """Compute counts, mean rating and exact median score by city and price, with all subtotals.

    Scores have three decimals, so each group is pre-aggregated into a histogram of bounded size.
    """
    score_column = "popularity_score"
    grouping_sets = [["city", "price"], ["city"], ["price"], []]
    level_index = "1 + 2 * grouping(city) + grouping(price)"
    level_name = f"elt({level_index}, 'city_price', 'city', 'price', 'all')"
    histograms = restaurants.groupingSets(
        [[*keys, score_column] for keys in grouping_sets], "city", "price", score_column
    ).agg(
        expr(f"{level_name} AS grouped_by"),
        expr("count(*) AS n"),
        expr("count_if(array_contains(transactions, 'delivery')) AS n_delivering"),
        expr("sum(rating) AS rating_sum"),
        expr("count(rating) AS n_rated"),
    )
    empty_total = restaurants.sparkSession.sql(
        "SELECT 'all' AS grouped_by, 0L AS n, 0L AS n_delivering"
    )
    return (
        histograms.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grouped_by", "city", "price")
        .agg(
            expr("sum(n) AS n_restaurants"),
            expr("sum(n_delivering) AS n_delivering"),
            expr("try_divide(sum(rating_sum), sum(n_rated)) AS avg_rating"),
            expr(f"percentile({score_column}, 0.5, n) AS median_popularity"),
        )
    )


def category_pairs(listings: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of categories on the same listing."""
    title_sets = materialize(
        listings.groupBy(
            distinct_values(col("category_titles")).alias("titles")
        ).count()
    ).filter("size(titles) > 0")
    titles = title_sets.selectExpr("*", "posexplode(titles) AS (position, category_a)")
    category_counts = titles.groupBy("category_a").agg(expr("sum(count) AS n_a"))
    pairs = (
        titles.selectExpr(
            "*", "explode(slice(titles, position + 2, size(titles))) AS category_b"
        )
        .groupBy("category_a", "category_b")
        .agg(expr("sum(count) AS n_both"))
    )
    pairs = skew_join(pairs, category_counts, ["category_a"])
    pairs = skew_join(pairs, category_counts.toDF("category_b", "n_b"), ["category_b"])
    n_categorized = title_sets.agg(F.sum("count")).scalar()
    lift = expr("double(n_both)") * n_categorized / expr("double(n_a) * n_b")
    return pairs.select(
        "category_a", "category_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )


def chain_summary(restaurants: DataFrame, min_branches: int = 3) -> DataFrame:
    """Summarize restaurant chains, matching names regardless of case, spacing and punctuation.

    The first aggregation subtotals each chain by name variant and by city; the second merges them.
    """
    normalized = restaurants.withColumn("chain_key", fold_name(col("name")))
    branches = normalized.filter("chain_key != ''")
    subtotals = branches.groupingSets(
        [["chain_key", "name"], ["chain_key", "city"]], "chain_key", "name", "city"
    ).agg(
        expr("count(*) AS n"),
        expr("sum(rating) AS rating_sum"),
        expr("count(rating) AS n_rated"),
        expr("min(rating) AS min_rating"),
        expr("max(rating) AS max_rating"),
        F.min(popularity_key()).alias("top"),
    )
    name_filter = "FILTER (WHERE name IS NOT NULL)"
    return (
        subtotals.groupBy("chain_key")
        .agg(
            expr(f"min_by(name, struct(-n, name)) {name_filter} AS chain_name"),
            expr(f"sum(n) {name_filter} AS n_branches"),
            expr("count(city) AS n_cities"),
            expr(
                f"try_divide(sum(rating_sum) {name_filter}, sum(n_rated) {name_filter})"
            ).alias("avg_rating"),
            expr("min(min_rating) AS min_rating"),
            expr("max(max_rating) AS max_rating"),
            expr("min(top).id AS top_id"),
        )
        .filter(f"n_branches >= {min_branches}")
    )
