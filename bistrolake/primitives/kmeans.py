"""Deterministic k-means over many groups of any size at once.

MLlib fits one model per call, and its initialization depends on how the rows are partitioned.

Each iteration is one join and one partial aggregation over all points of the unconverged groups.
A group starts as a single cluster. Until it has enough clusters, each one samples another centroid
from its own points, weighted by squared distance as in k-means++. Sampling is hash-based.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bistrolake.primitives.joins import skew_join
from bistrolake.sources.scratch import materialize_as_table

_MAX_MISASSIGNED_FRACTION = 0.009
# Means are rounded to mask summation-order noise. Centroid shifts of that size are ignored.
_DIGITS = 10


def cluster_groups(
    points: DataFrame, k: int, dimensions: int, tolerance: float = 0.0
) -> DataFrame:
    """Add `cluster_no` to distinct rows with a string `group`, a `vector` and a `weight`.

    Each group gets `k` non-empty clusters, or one per point if it has fewer points. For over 99%
    of a group's weight, the assigned cluster's mean is the nearest one, to within `tolerance`.
    """
    points = materialize_as_table(points)
    initial_centroids = points.groupBy("group").agg(
        expr("array(min(vector)) AS centres")
    )
    active = initial_centroids.withColumn("previous", expr("IF(false, centres, NULL)"))
    converged = []
    for iteration in count():
        updated = materialize_as_table(
            _update_centroids(points, active, dimensions, tolerance, seed=iteration)
        )
        # `centres` are the means of the clusters defined by `previous`, so the convergence check
        # applies to the assignments from `previous`.
        is_converged = (
            f"previous IS NOT NULL AND misplaced_share <= {_MAX_MISASSIGNED_FRACTION}"
        )
        converged.append(
            updated.filter(is_converged).selectExpr("group", "previous AS centres")
        )
        has_all_clusters = (
            f"size(means) = size(centres) AND (size(means) = {k} OR size(drawn) = 0)"
        )
        active = updated.filter(f"NOT ({is_converged})").selectExpr(
            "group",
            f"slice(concat(means, drawn), 1, {k}) AS centres",
            f"IF({has_all_clusters}, centres, NULL) AS previous",
        )
        if active.isEmpty():
            break
    joined = skew_join(points, reduce(DataFrame.union, converged), ["group"])
    return joined.selectExpr(
        *points.columns, f"{_nearest_centroid_sql('centres')}.number AS cluster_no"
    )


def _squared_distance_sql(a: str, b: str) -> str:
    return f"aggregate(zip_with({a}, {b}, (x, y) -> x - y), 0D, (total, d) -> total + d * d)"


def _nearest_centroid_sql(centroids: str) -> str:
    """Build SQL for the `squared` distance and `number` of the centroid nearest to `vector`."""
    distance_struct = (
        f"struct({_squared_distance_sql('vector', 'centre')} AS squared, n AS number)"
    )
    return f"array_min(transform({centroids}, (centre, n) -> {distance_struct}))"


def _update_centroids(
    points: DataFrame, active: DataFrame, dimensions: int, tolerance: float, seed: int
) -> DataFrame:
    """Add new `means`, sampled centroids (`drawn`) and `misplaced_share` to each active group."""
    previous_centroid = f"get(centres, {_nearest_centroid_sql('previous')}.number)"
    assigned = skew_join(points, active, ["group"]).selectExpr(
        "group",
        "vector",
        "weight",
        f"{_nearest_centroid_sql('centres')} AS nearest",
        f"sqrt({_squared_distance_sql('vector', previous_centroid)}) AS former_distance",
    )
    weighted_sums = ", ".join(
        f"sum(weight * vector[{axis}])" for axis in range(dimensions)
    )
    # Weighted sampling: a point has the smallest exponential variate with probability
    # proportional to its rate.
    uniform = f"(pmod(xxhash64({seed}, vector), {2**40}) + 1) / {2**40 + 1}"
    sampling_key = f"try_divide(-ln({uniform}), weight * nearest.squared)"
    is_misassigned = f"former_distance - sqrt(nearest.squared) > {tolerance}"
    clusters = assigned.groupBy("group", "nearest.number").agg(
        expr(f"array({weighted_sums}) AS sums"),
        expr("sum(weight) AS weight"),
        expr(
            f"min(IF(nearest.squared > 0, struct({sampling_key}, vector), NULL)) AS draw"
        ),
        expr("count(*) AS n_points"),
        expr(f"sum(IF({is_misassigned}, weight, 0)) AS misplaced"),
    )
    rounded_mean = f"transform(sums, total -> round(total / weight, {_DIGITS}))"
    groups = clusters.groupBy("group").agg(
        expr(
            f"sort_array(collect_list(struct(number, {rounded_mean} AS mean))) AS means"
        ),
        expr("sort_array(collect_list(IF(n_points > 1, draw, NULL))).vector AS drawn"),
        expr("sum(misplaced) / sum(weight) AS misplaced_share"),
    )
    has_moved = f"{_squared_distance_sql('c.mean', 'centres[c.number]')} > {dimensions}e-{2 * _DIGITS}"
    means = expr(f"transform(means, c -> IF({has_moved}, c.mean, centres[c.number]))")
    return groups.join(active, "group").withColumn("means", means)
