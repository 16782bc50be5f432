"""Detect restaurants listed under multiple ids, using proximity and fuzzy name matching.

Listings with the same normalized name in the same small spatial block share a *bucket* (the `spot`
column). They are guaranteed duplicates, so names are compared only between buckets, regardless of
bucket size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, explode, expr, levenshtein, lit

from bistrolake.functions.geo import haversine_m
from bistrolake.functions.text import fold_name
from bistrolake.operators.curation import filter_located
from bistrolake.primitives import nearby
from bistrolake.primitives.components import with_component
from bistrolake.primitives.grid import Grid
from bistrolake.primitives.joins import salted_join, skew_join
from bistrolake.primitives.nearby import POINT_COLUMNS
from bistrolake.primitives.signatures import edit_signatures, fingerprint, gram_hashes
from bistrolake.sources.scratch import materialize

_NGRAM_LENGTH = 2
_ROWS_PER_SALT = 500


@dataclass(frozen=True)
class DuplicateRule:
    """Match listings within `max_distance_m` whose normalized names are within `max_edits`.

    `cell_rows` does not affect results. In grid cells with more buckets than this, buckets are
    compared only if their names also share a signature.
    """

    max_distance_m: float = 100.0
    max_edits: int = 2
    cell_rows: int = 1500

    @property
    def spot_diameter_m(self) -> float:
        """Maximum distance between listings in the same bucket."""
        return self.max_distance_m / 4


DEFAULT_RULE = DuplicateRule()


def find_duplicate_pairs(
    listings: DataFrame, rule: DuplicateRule = DEFAULT_RULE
) -> DataFrame:
    """Return all duplicate listing pairs with their geographic distance and name edit distance."""
    bucketed = materialize(_assign_buckets(listings, rule))
    left = bucketed.selectExpr("spot AS a", "struct(id, latitude, longitude) AS one")
    right = left.toDF("b", "other")
    left_candidates = skew_join(
        left, _find_candidate_bucket_pairs(bucketed, rule).drop("distance_m"), ["a"]
    )
    coordinate_cols = map(
        col, ("one.latitude", "one.longitude", "other.latitude", "other.longitude")
    )
    return (
        salted_join(right, left_candidates, ["b"], ["other.id"], _ROWS_PER_SALT)
        .withColumn("distance_m", haversine_m(*coordinate_cols))
        .filter(
            f"(a != b OR one.id < other.id) AND distance_m <= {rule.max_distance_m}"
        )
        .selectExpr(
            "least(one.id, other.id) AS id_a",
            "greatest(one.id, other.id) AS id_b",
            "distance_m",
            "edit_distance",
        )
    )


def find_duplicate_groups(
    listings: DataFrame, rule: DuplicateRule = DEFAULT_RULE
) -> DataFrame:
    """Return each listing with its transitive duplicate group and the group's most-reviewed id."""
    listings = materialize(
        listings.select("id", "name", "review_count", *POINT_COLUMNS)
    )
    bucketed = _assign_buckets(listings, rule)
    components = with_component(bucketed, "spot", _find_linked_buckets(bucketed, rule))
    group_members = materialize(
        listings.join(components.select("id", "component"), "id", "left").selectExpr(
            "id",
            "review_count",
            "struct(component, IF(component IS NULL, id, NULL) AS lone_id) AS group",
        )
    )
    group_stats = group_members.groupBy("group").agg(
        expr("min(id) AS group_id"),
        expr("count(*) AS group_size"),
        expr(
            "min_by(id, struct(review_count IS NULL, ~review_count, id)) AS survivor_id"
        ),
    )
    joined = skew_join(group_members, group_stats, ["group"])
    return joined.select("id", "group_id", "group_size", "survivor_id")


def _assign_buckets(listings: DataFrame, rule: DuplicateRule) -> DataFrame:
    normalized = filter_located(listings).withColumn("folded", fold_name(col("name")))
    bucket_key = concat_ws(
        ":", nearby.spatial_block_key(rule.spot_diameter_m), "folded"
    )
    return normalized.filter("folded != ''").select(
        "id", *POINT_COLUMNS, "folded", bucket_key.alias("spot")
    )


def _find_candidate_bucket_pairs(bucketed: DataFrame, rule: DuplicateRule) -> DataFrame:
    """Return candidate bucket pairs `a <= b`, with `distance_m` between representative points."""
    buckets = materialize(
        bucketed.groupBy("spot", "folded")
        .agg(expr("min(struct(latitude, longitude)) AS point"))
        .withColumn("grams", gram_hashes(col("folded"), _NGRAM_LENGTH))
        .select("spot", "folded", fingerprint("grams"), "point.*")
    )
    search_radius_m = rule.max_distance_m + 2 * rule.spot_diameter_m
    grid = nearby.surface_grid(search_radius_m)
    queries = nearby.as_queries(
        buckets.toDF("a", "name_a", "bits_a", *POINT_COLUMNS), lit(search_radius_m)
    )
    probes = grid.probe(queries)
    indexed_targets = grid.file(
        nearby.as_targets(buckets.toDF("b", "name_b", "bits_b", *POINT_COLUMNS))
    )

    # A single edit removes at most n n-grams and adds at most n.
    prefilter_sql = (
        f"bit_count(bits_a ^ bits_b) <= {2 * _NGRAM_LENGTH * rule.max_edits} AND a <= b"
    )
    edit_distance = levenshtein("name_a", "name_b", rule.max_edits)
    return (
        _meet(probes, indexed_targets, grid, rule)
        .filter(
            expr(prefilter_sql) & (grid.gap() <= col("_radius")) & (edit_distance >= 0)
        )
        .withColumns(
            {"edit_distance": edit_distance, "distance_m": nearby.distance_to_target()}
        )
        .select("a", "b", "edit_distance", "distance_m")
        .distinct()
    )


def _meet(
    probes: DataFrame, indexed_targets: DataFrame, grid: Grid, rule: DuplicateRule
) -> DataFrame:
    """Join buckets on grid cell, adding a name signature to the join key in dense cells."""
    dense_cells = grid.crowded_cells(indexed_targets, rule.cell_rows)
    if dense_cells is None:
        return skew_join(probes, indexed_targets, grid.keys)

    def explode_dense_signatures(df: DataFrame, name_col: str) -> DataFrame:
        signature = explode(edit_signatures(col(name_col), rule.max_edits))
        return skew_join(df, dense_cells, grid.keys, "left_semi").withColumn(
            "signature", signature
        )

    sparse_pairs = skew_join(
        probes,
        skew_join(indexed_targets, dense_cells, grid.keys, "left_anti"),
        grid.keys,
    )
    join_keys = [*grid.keys, "signature"]
    dense_pairs = skew_join(
        explode_dense_signatures(probes, "name_a"),
        explode_dense_signatures(indexed_targets, "name_b"),
        join_keys,
    )
    return sparse_pairs.unionByName(dense_pairs.drop("signature"))


def _find_linked_buckets(bucketed: DataFrame, rule: DuplicateRule) -> DataFrame:
    """Return pairs of distinct buckets `(a, b)` linked by at least one duplicate listing pair."""
    candidate_pairs = materialize(
        _find_candidate_bucket_pairs(bucketed, rule).filter("a != b")
    )
    confirmed_pairs = candidate_pairs.filter(
        f"distance_m <= {rule.max_distance_m}"
    ).select("a", "b")
    bucket_points = bucketed.select("spot", *POINT_COLUMNS).distinct()
    multi_point_buckets = bucket_points.groupBy("spot").count().filter("count > 1")
    unconfirmed_pairs = materialize(
        candidate_pairs.filter(f"distance_m > {rule.max_distance_m}")
        .selectExpr("a", "b", "explode(array(a, b)) AS spot")
        .join(multi_point_buckets, "spot", "left_semi")
        .select("a", "b")
        .distinct()
    )
    if unconfirmed_pairs.isEmpty():
        return confirmed_pairs
    # Other listings in these buckets may be closer than the two representative points.
    targets = skew_join(
        bucket_points.withColumnRenamed("spot", "b"),
        unconfirmed_pairs,
        ["b"],
        "left_semi",
    )
    index = nearby.SurfaceIndex(
        targets.selectExpr("*", "1L AS weight"), rule.max_distance_m, ["b"]
    )
    queries = skew_join(
        bucket_points.withColumnRenamed("spot", "a"), unconfirmed_pairs, ["a"]
    )
    return confirmed_pairs.union(
        index.total_within(queries, lit(rule.max_distance_m)).select("a", "b")
    )
