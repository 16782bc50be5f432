"""Exact geospatial searches: radius, nearest-neighbour and top-k within a radius.

Queries and targets both have `latitude` and `longitude`. Results keep the query's coordinates and
add `distance_m`. A grid index generates candidates, which are then filtered by haversine distance.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat_ws, floor, greatest, least, lit, log

from bistrolake.functions.geo import EARTH_RADIUS_M, cartesian_m, chord_m, haversine_m
from bistrolake.primitives.grid import (
    COUNTING_CELL_LIMITS,
    RANKING_CELL_LIMITS,
    CellLimits,
    Grid,
    GridIndex,
    is_clearly_within,
    with_query_position,
    with_target_position,
)
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.ordered import number_rows
from bistrolake.primitives.parallel import spread
from bistrolake.primitives.ranking import top_k_per_group
from bistrolake.sources.scratch import materialize, materialize_as_table

POINT_COLUMNS = ("latitude", "longitude")
# More than half the Earth's circumference.
UNBOUNDED_DISTANCE_M = 4 * EARTH_RADIUS_M

_TARGET_POINT_COLUMNS = ("_target_latitude", "_target_longitude")
_TIER_GROWTH = 8
# Circles up to this radius share one grid. Each larger radius class spans a factor of four.
_MIN_RADIUS_CLASS_M = 1000
_RADIUS_CLASS_FACTOR = 4
_RADIUS_GROWTH_FACTOR = 16
# For a distant query most targets in a cell cannot be the nearest, so even small cells are pruned.
_DISTANT_CELL_LIMITS = CellLimits(crowded=16, refined=16)


def surface_grid(reach_m: float, by: Sequence[str] = ()) -> Grid:
    """Build a grid for search radii of up to `reach_m`."""
    return Grid.for_reach(3, min(reach_m, 2 * EARTH_RADIUS_M), by)


def as_targets(points: DataFrame) -> DataFrame:
    """Add Cartesian target positions and rename the coordinates for `distance_to_target`."""
    targets = with_target_position(points, cartesian_m(*map(col, POINT_COLUMNS)))
    return targets.withColumnsRenamed(
        dict(zip(POINT_COLUMNS, _TARGET_POINT_COLUMNS, strict=True))
    )


def as_queries(points: DataFrame, radius_m: Column) -> DataFrame:
    """Add Cartesian query positions and the search radius as a chord length."""
    return with_query_position(
        points, cartesian_m(*map(col, POINT_COLUMNS)), chord_m(radius_m)
    )


def distance_to_target() -> Column:
    """Return the haversine distance in metres for a joined query-target pair."""
    return haversine_m(*map(col, (*POINT_COLUMNS, *_TARGET_POINT_COLUMNS)))


def spatial_block_key(diameter_m: float) -> Column:
    """Return a spatial blocking key. Any two points with the same key are within `diameter_m`."""
    side = 0.999 * diameter_m / 3**0.5
    return concat_ws(
        ":", *(floor(axis / side) for axis in cartesian_m(*map(col, POINT_COLUMNS)))
    )


class SurfaceIndex:
    """Spatial index of targets for search radii of up to `reach_m`."""

    def __init__(
        self,
        targets: DataFrame,
        reach_m: float,
        by: Sequence[str] = (),
        limits: CellLimits = COUNTING_CELL_LIMITS,
    ) -> None:
        self._index = GridIndex(as_targets(targets), surface_grid(reach_m, by), limits)
        self._target_columns = [
            name for name in targets.columns if name not in (*POINT_COLUMNS, *by)
        ]
        self._distance = distance_to_target()

    def within(self, queries: DataFrame, radius_m: Column) -> DataFrame:
        """Join each query to every target at most `radius_m` away."""
        return self._measure(
            self._index.pairs(as_queries(queries, radius_m)), queries, radius_m
        )

    def nearest_candidates(
        self, queries: DataFrame, radius_m: Column, key: Sequence[str], k: int
    ) -> DataFrame:
        """Return a subset of `within` that includes the `k` nearest targets of each query."""
        pairs = self._index.nearest_candidates(as_queries(queries, radius_m), key, k)
        return self._measure(pairs, queries, radius_m)

    def total_within(
        self, queries: DataFrame, radius_m: Column, labels: Sequence[str] = ()
    ) -> DataFrame:
        """Sum the `weight` of targets within `radius_m` of each distinct query as `total`.

        Results are also grouped by the target columns in `labels`. Zero totals are omitted.
        """
        positioned = as_queries(queries, radius_m)
        return self._index.total_weight(
            positioned, queries.columns, self._distance <= radius_m, labels
        )

    def _measure(
        self, pairs: DataFrame, queries: DataFrame, radius_m: Column
    ) -> DataFrame:
        distance = self._distance.alias("distance_m")
        with_distance = pairs.select(*queries.columns, *self._target_columns, distance)
        return with_distance.filter(col("distance_m") <= radius_m)


class CircleIndex:
    """Spatial index of targets for search circles of any radius.

    Circles are bucketed into radius classes, each with its own grid resolution, so one very large
    circle does not coarsen the grid for the others.
    """

    def __init__(self, targets: DataFrame) -> None:
        self._targets = materialize(targets)
        self._indexes: dict[int, tuple[float, SurfaceIndex]] = {}

    def within(self, circles: DataFrame, radius_m: Column) -> DataFrame:
        """See `SurfaceIndex.within`."""
        classes = self._by_class(circles, radius_m)
        return reduce(
            DataFrame.union,
            (index.within(subset, radius_m) for subset, index in classes),
        )

    def total_within(self, circles: DataFrame, radius_m: Column) -> DataFrame:
        """See `SurfaceIndex.total_within`."""
        classes = self._by_class(circles, radius_m)
        totals = (index.total_within(subset, radius_m) for subset, index in classes)
        return reduce(DataFrame.union, totals)

    def _by_class(
        self, circles: DataFrame, radius_m: Column
    ) -> Iterator[tuple[DataFrame, SurfaceIndex]]:
        capped_radius = least(radius_m, lit(UNBOUNDED_DISTANCE_M))
        radius_ratio = greatest(capped_radius / _MIN_RADIUS_CLASS_M, lit(1))
        radius_class = ceil(log(float(_RADIUS_CLASS_FACTOR), radius_ratio))
        max_radii = (
            circles.groupBy(radius_class).agg(F.max(radius_m).cast("double")).collect()
        )
        for class_id, reach_m in max_radii or [(0, 0.0)]:
            if class_id not in self._indexes or self._indexes[class_id][0] < reach_m:
                self._indexes[class_id] = reach_m, SurfaceIndex(self._targets, reach_m)
            yield circles.filter(radius_class == class_id), self._indexes[class_id][1]


def find_nearest_unbounded(
    queries: DataFrame,
    targets: DataFrame,
    *,
    query_id: str,
    target_id: str,
    usual_reach_m: float,
) -> DataFrame:
    """Return each query's nearest target at any distance, or no rows if there are no targets.

    The search radius is expanded iteratively, retrying only the queries that are still unmatched.
    """
    results = []
    reach_m = usual_reach_m
    limits = RANKING_CELL_LIMITS
    while True:
        search_kwargs = {"query_id": query_id, "target_id": target_id, "k": 1}
        matches = find_k_nearest(
            queries, targets, reach_m=reach_m, limits=limits, **search_kwargs
        )
        results.append(materialize(matches))
        queries = materialize_as_table(queries.join(results[-1], query_id, "left_anti"))
        if reach_m >= UNBOUNDED_DISTANCE_M or queries.isEmpty():
            return reduce(DataFrame.unionByName, results)
        reach_m = reach_m * _RADIUS_GROWTH_FACTOR
        limits = _DISTANT_CELL_LIMITS


def find_k_nearest(
    queries: DataFrame,
    targets: DataFrame,
    *,
    query_id: str,
    target_id: str,
    k: int,
    reach_m: float,
    by: Sequence[str] = (),
    limits: CellLimits = RANKING_CELL_LIMITS,
) -> DataFrame:
    """Return each query's `k` nearest targets with the same `by` values, ranked in `place`.

    Ties are broken by the lowest `target_id`, so only `k` targets per location can qualify.
    """
    pruned_targets = top_k_per_group(
        targets, [*by, *POINT_COLUMNS], [target_id], k
    ).drop("place")
    index = SurfaceIndex(pruned_targets, reach_m, by, limits)
    candidates = index.nearest_candidates(queries, lit(reach_m), [query_id, *by], k)
    return top_k_per_group(candidates, [query_id, *by], ["distance_m", target_id], k)


def find_top_k_within_radius(
    queries: DataFrame,
    targets: DataFrame,
    *,
    reach_m: float,
    eligible: Column,
    sort_key: Column,
    keep: Sequence[str],
    k: int,
    limits: CellLimits = RANKING_CELL_LIMITS,
) -> DataFrame:
    """Return the top `k` eligible targets within `reach_m` of each distinct query.

    Targets are ranked by ascending `sort_key`, which must be unique. `keep` lists the target
    columns to return. Dense cells are scanned in rank order, in tiers of increasing size, and a
    query stops probing a cell once no remaining target in it could improve the result.
    """
    grid, key = surface_grid(reach_m), queries.columns
    indexed = materialize(
        grid.file(as_targets(spread(targets).withColumn("_sort_key", sort_key)))
    )
    probes = grid.probe(as_queries(spread(queries, *key), lit(reach_m)))
    distance = distance_to_target()
    in_radius = is_clearly_within(grid.gap()) | (distance <= reach_m)

    def get_top_k(
        cell_probes: DataFrame, tier: DataFrame, previous: DataFrame | None = None
    ) -> DataFrame:
        pairs = skew_join(cell_probes, tier, grid.keys).filter(
            grid.gap() <= col("_radius")
        )
        matches = pairs.filter(in_radius & eligible).select(
            *key, *keep, *_TARGET_POINT_COLUMNS, "_sort_key"
        )
        if previous is not None:
            matches = matches.unionByName(previous.drop("place"))
        return top_k_per_group(matches, key, ["_sort_key"], k)

    dense_cells = grid.crowded_cells(indexed, limits.crowded)
    if dense_cells is None:
        top_k = get_top_k(probes, indexed)
    else:
        top_k = get_top_k(
            probes, skew_join(indexed, dense_cells, grid.keys, "left_anti")
        )
        probes, remaining = (
            skew_join(df, dense_cells, grid.keys, "left_semi")
            for df in (probes, indexed)
        )
        remaining = materialize_as_table(
            number_rows(remaining, ["_sort_key"], "_rank", by=grid.keys)
        )
        tier_end = limits.refined
        while not probes.isEmpty():
            tier = spread(remaining.filter(f"_rank < {tier_end}"))
            remaining = remaining.filter(f"_rank >= {tier_end}")
            top_k = materialize_as_table(get_top_k(spread(probes, *key), tier, top_k))
            thresholds = top_k.filter(f"place = {k}").selectExpr(
                *key, "_sort_key AS _bar"
            )
            probes = materialize_as_table(
                _prune_probes(probes, remaining, thresholds, grid)
            )
            tier_end *= _TIER_GROWTH
    return top_k.select(*key, "place", *keep, distance.alias("distance_m"))


def _prune_probes(
    probes: DataFrame, remaining: DataFrame, thresholds: DataFrame, grid: Grid
) -> DataFrame:
    """Keep probes whose cell may still hold an in-range target sorting below the query's `_bar`."""
    cell_bounds = remaining.groupBy(*grid.keys).agg(
        grid.box(), F.min("_sort_key").alias("_next")
    )
    return (
        skew_join(probes, cell_bounds, grid.keys)
        .filter(grid.near_side() <= col("_radius"))
        .join(thresholds, thresholds.drop("_bar").columns, "left")
        .filter("_bar IS NULL OR _next < _bar")
        .select(*probes.columns)
    )
