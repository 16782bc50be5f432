"""Content-based recommendations of similar restaurants.

Two restaurants are a candidate pair if they share a blocking key (`trait`): their name, their full
category set or any single category. Their dissimilarity is the sum of two learned terms: a
frequency penalty for the rarest shared trait, and the distance between their embeddings (`style`).
The embedding is a PCA projection of price, popularity and hourly opening features, with the three
groups scaled to equal variance. If none of a restaurant's traits yields enough candidates, it is
also compared with all other restaurants.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    expr,
    lit,
    log1p,
    nullif,
    signum,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from bistrolake.functions.arrays import distinct_values
from bistrolake.functions.hours import period_covers, usable_periods
from bistrolake.functions.listing import is_finite, price_tier
from bistrolake.functions.text import fold_name
from bistrolake.primitives.grid import CellLimits
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.neighbours import find_nearest_in_groups
from bistrolake.primitives.parallel import get_partition_count_for_rows
from bistrolake.sources.scratch import materialize_as_table

EMBEDDING_DIMENSIONS = 4

_DEFAULT_PRICE_TIER = 2
# Score scaling is roughly linear up to this value and logarithmic well above it.
_SCORE_SCALE = 30
_HOURS_PER_DAY = 24
_N_FEATURES = 2 + _HOURS_PER_DAY
_CELL_LIMITS = CellLimits(crowded=16_000, refined=96)


def build_restaurant_profiles(listings_df: DataFrame) -> DataFrame:
    """Build each listing's `traits` and `style` embedding, whose total variance is at most 1."""
    features_df = materialize_as_table(
        listings_df.withColumn("periods", usable_periods(col("business_hours")))
        .withColumn("titles", array_compact("category_titles"))
        .select(
            "id",
            _categorical_features().alias("traits"),
            _numeric_features().alias("measures"),
        )
    )
    projections = ", ".join(
        " + ".join(f"{weight!r}D * measures[{i}]" for i, weight in enumerate(component))
        for component in _principal_components(_covariance(features_df)).tolist()
    )
    return features_df.selectExpr("id", "traits", f"array({projections}) AS style")


def find_most_similar(
    df: DataFrame, k: int = 5, limits: CellLimits = _CELL_LIMITS
) -> DataFrame:
    """Return the exact top `k` matches for each profile, with a `similarity` from 0 to 1.

    Within a trait, ranking depends only on embedding distance, so the overall top `k` are always
    among the per-trait nearest neighbours.
    """
    df = materialize_as_table(df)
    n_listings = df.count()
    traits_df = df.selectExpr("id", "style", "inline(traits)")
    catch_all_df = df.selectExpr("id", "style", "'nothing' AS shared", "0L AS trait")
    counts_df = traits_df.union(catch_all_df).groupBy("trait", "shared").count()
    counts_df = materialize_as_table(counts_df.filter("count > 1"))
    shared_traits_df = skew_join(traits_df, counts_df.drop("shared"), ["trait"])
    covered_ids_df = shared_traits_df.filter(f"count > {k}").select("id").distinct()
    fallback_ids_df = materialize_as_table(
        df.select("id").join(covered_ids_df, "id", "left_anti")
    )
    members_df = shared_traits_df.drop("count").withColumn("asks", lit(True))
    if not fallback_ids_df.isEmpty():
        flagged_df = catch_all_df.join(
            fallback_ids_df.withColumn("asks", lit(True)), "id", "left"
        )
        members_df = members_df.unionByName(flagged_df.fillna({"asks": False}))
    points_df = members_df.selectExpr(
        "id", "trait AS group", "style AS position", "asks"
    )
    knn_df = find_nearest_in_groups(points_df, EMBEDDING_DIMENSIONS, k, limits)

    freq_penalty = f"ln(count / 2) / {math.log(max(n_listings, 2))}D AS commonness"
    candidate = "struct(commonness + gap AS unlikeness, other AS similar_id, shared)"
    candidates = f"flatten(collect_list(zip_with(neighbours, gaps, (other, gap) -> {candidate})))"
    # Deduplicate candidates that match on several traits, keeping the best match.
    is_first = (
        "(offer, n) -> array_position(offers.similar_id, offer.similar_id) = n + 1"
    )
    return (
        skew_join(
            knn_df,
            counts_df.selectExpr("trait AS group", "shared", freq_penalty),
            ["group"],
        )
        .repartition(
            get_partition_count_for_rows(df.sparkSession, k * n_listings), "id"
        )
        .groupBy("id")
        .agg(expr(f"sort_array({candidates}) AS offers"))
        .selectExpr(
            "id", f"posexplode(slice(filter(offers, {is_first}), 1, {k})) AS (n, best)"
        )
        .selectExpr(
            "id",
            "n + 1 AS place",
            "best.similar_id",
            "exp(-best.unlikeness) AS similarity",
            "best.shared",
        )
    )


def _covariance(features_df: DataFrame) -> np.ndarray:
    """Compute the covariance matrix of `measures` in one pass by averaging pairwise products."""
    mean_products = ", ".join(f"avg(own * measures[{j}])" for j in range(_N_FEATURES))
    exploded_df = features_df.selectExpr(
        "measures", "posexplode(measures) AS (number, own)"
    )
    moments_df = exploded_df.groupBy("number").agg(
        avg("own"), expr(f"array({mean_products})")
    )
    means = np.zeros(_N_FEATURES)
    moments = np.zeros((_N_FEATURES, _N_FEATURES))
    for i, mean, row in moments_df.collect():
        means[i], moments[i] = mean, row
    return moments - np.outer(means, means)


def _principal_components(covariance: np.ndarray) -> np.ndarray:
    """Return the top PCA components after scaling price, popularity and hours to equal variance."""
    blocks = np.split(covariance.diagonal(), [1, 2])
    scales = [
        (len(blocks) * max(block.sum(), 1e-6)) ** -0.5
        for block in blocks
        for _ in block
    ]
    _, components = np.linalg.eigh(covariance * np.outer(scales, scales))
    return components.T[-EMBEDDING_DIMENSIONS:] * scales


def _categorical_features() -> Column:
    """Build the blocking keys as structs of key type (`shared`) and hash (`trait`).

    An empty category set is also a key.
    """
    values = {
        "name": nullif(fold_name(col("name")), lit("")),
        "categories": distinct_values(col("titles")),
    }

    def build_key(kind: Column, value: Column) -> Column:
        entry = struct(kind.alias("shared"), xxhash64(kind, value).alias("trait"))
        return when(value.isNotNull(), entry)

    full_match_keys = array(
        *(build_key(lit(kind), value) for kind, value in values.items())
    )
    title_keys = transform(
        values["categories"], lambda title: build_key(lit("category"), title)
    )
    return array_compact(concat(full_match_keys, title_keys))


def _numeric_features() -> Column:
    """Build the feature vector: price tier, popularity and number of days open at each hour."""
    tier = coalesce(price_tier(col("price")), lit(_DEFAULT_PRICE_TIER))
    score = col("popularity_score")
    log_score = signum(score) * log1p(F.abs(score) / _SCORE_SCALE)
    score = when(is_finite(score), log_score).otherwise(0.0)

    def count_open_days(at_time: Column) -> Column:
        matching_periods = F.filter(
            "periods",
            lambda p: period_covers(p.start_time, p.end_time, p.is_overnight, at_time),
        )
        return size(array_distinct(matching_periods["day_of_week"])).cast("double")

    hour_starts = expr(f"sequence(0, {_HOURS_PER_DAY - 1} * 3600, 3600)")
    return concat(array(tier, score), transform(hour_starts, count_open_days))
