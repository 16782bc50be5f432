"""Euclidean distance joins using a grid index that is adaptively refined in dense cells.

*Query* points search for *target* points. Both are assigned to grid cells and equi-joined on the
cell key. Where a cell has too many targets, queries descend through finer grids. At each level they
join only to the targets' bounding boxes and prune those that cannot match, so the cost scales with
the output size rather than quadratically with density. The two sides must have no columns in
common except `by`.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, when

from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.parallel import spread
from bistrolake.sources.scratch import materialize, materialize_as_table

# Added to every bound, so that rounding never prunes a true match.
DISTANCE_TOLERANCE = 1e-6

_CELL_SIDE_PER_REACH = 3
# A power of two, so that floating-point division nests the cells exactly.
_FANOUT = 4
_MIN_CELL_SIDE = 1e-4
_SMALL_CELL_COUNT = 32


@dataclass(frozen=True)
class CellLimits:
    """Thresholds for splitting cells with over `crowded` targets into subcells of up to `refined`.

    The limits affect performance only. Ranking sorts its candidates and benefits from small
    subcells; for counting, larger subcells are cheaper than extra refinement levels.
    """

    crowded: int
    refined: int


RANKING_CELL_LIMITS = CellLimits(crowded=1500, refined=48)
COUNTING_CELL_LIMITS = CellLimits(crowded=3000, refined=500)


@dataclass(frozen=True)
class Grid:
    """A uniform grid of cubic cells.

    Cells are partitioned by the `by` columns, present on both sides, and the `labels` columns,
    present only on targets. Inputs need the coordinate columns added by `with_target_position`
    or `with_query_position`.
    """

    dimensions: int
    side: float
    by: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()

    @classmethod
    def for_reach(
        cls, dimensions: int, radius: float, by: Sequence[str] = ()
    ) -> "Grid":
        """Create a grid in which a ball of the given `radius` spans at most two cells per axis."""
        return cls(
            dimensions, max(_CELL_SIDE_PER_REACH * radius, _MIN_CELL_SIDE), tuple(by)
        )

    @property
    def keys(self) -> list[str]:
        """The join keys between queries and targets."""
        return [*self.by, "_cell"]

    def cell(self, of_query: bool = False) -> Column:
        """Return the cell key of a target, or of a query if `of_query` is set."""
        return expr(
            self._cell_at(f"floor({'_q#' if of_query else '_t#'} / {self.side!r}D)")
        )

    def file(self, targets: DataFrame) -> DataFrame:
        """Add the `_cell` key to each target."""
        return targets.withColumn("_cell", self.cell())

    def probe(self, queries: DataFrame) -> DataFrame:
        """Explode each query into one row per cell that its search radius may overlap."""
        probes = queries.filter("_radius >= 0")
        for axis in range(self.dimensions):
            bounds = (
                f"floor((_q{axis} {sign} _radius) / {self.side!r}D)" for sign in "-+"
            )
            probes = probes.selectExpr(
                "*", f"explode(sequence({', '.join(bounds)})) AS _i{axis}"
            )
        return probes.selectExpr(*queries.columns, f"{self._cell_at('_i#')} AS _cell")

    def crowded_cells(self, targets: DataFrame, max_rows: int) -> DataFrame | None:
        """Return the `keys` of cells with over `max_rows` targets, or None if there are none."""
        cells = (
            self.file(targets).groupBy(*self.keys).count().filter(f"count > {max_rows}")
        )
        return None if cells.isEmpty() else materialize_as_table(cells.drop("count"))

    def occupancy(self, targets: DataFrame) -> tuple[int, int]:
        """Return the number of occupied cells and the largest target count of a splittable cell."""
        has_extent = self._each("min(_t#) < max(_t#)", " OR ")
        n_separable = expr(f"IF({has_extent}, count(*), 0) AS n")
        cells = self.file(targets).groupBy(*self.keys).agg(n_separable)
        return tuple(cells.selectExpr("count(*)", "coalesce(max(n), 0)").first())

    def gap(self) -> Column:
        """Return the Euclidean distance from a query to a target."""
        return self._length("_q# - _t#")

    def box(self) -> Column:
        """Aggregate targets into their bounding box."""
        return expr(
            f"struct({self._each('min(_t#) AS low#, max(_t#) AS high#', ', ')}) AS _box"
        )

    def near_side(self) -> Column:
        """Return the minimum distance from a query to any point in a bounding box."""
        return self._length("greatest(_box.low# - _q#, _q# - _box.high#, 0D)")

    def far_side(self) -> Column:
        """Return the maximum distance from a query to any point in a bounding box."""
        return self._length("greatest(_q# - _box.low#, _box.high# - _q#)")

    def _cell_at(self, index: str) -> str:
        """Build the SQL for a cell key. Keys differ between grids, so grids can share one join."""
        parts = [f"{self.side!r}D", self._each(index, ", "), *self.labels]
        return f"xxhash64({', '.join(parts)})"

    def _length(self, component: str) -> Column:
        return expr(f"sqrt({self._each(f'({component}) * ({component})', ' + ')})")

    def _each(self, template: str, separator: str) -> str:
        """Expand a SQL template once per axis, replacing `#` with the axis index."""
        return separator.join(
            template.replace("#", str(axis)) for axis in range(self.dimensions)
        )


def with_target_position(targets: DataFrame, axes: Sequence[Column]) -> DataFrame:
    """Add coordinate columns to the targets."""
    return targets.withColumns({f"_t{i}": axis for i, axis in enumerate(axes)})


def with_query_position(
    queries: DataFrame, axes: Sequence[Column], radius: Column
) -> DataFrame:
    """Add coordinate and search radius columns to the queries."""
    position = {f"_q{i}": axis for i, axis in enumerate(axes)}
    return queries.withColumns({**position, "_radius": radius + DISTANCE_TOLERANCE})


def is_clearly_within(distance: Column) -> Column:
    """Return whether a distance is within the query radius regardless of rounding error."""
    return distance < col("_radius") - 2 * DISTANCE_TOLERANCE


class GridIndex:
    """A reusable spatial index over targets, with nested grids for dense cells."""

    def __init__(self, targets: DataFrame, grid: Grid, limits: CellLimits) -> None:
        self.grid = grid
        # Spark may broadcast either side of a join, so repartition both across all tasks.
        self._roomy = materialize(spread(targets))
        self._crowded: DataFrame | None = None
        self._levels = [grid]
        dense_cells = grid.crowded_cells(self._roomy, limits.crowded)
        if dense_cells is not None:
            indexed = grid.file(self._roomy)
            self._roomy = skew_join(indexed, dense_cells, grid.keys, "left_anti")
            self._crowded = materialize(
                skew_join(indexed, dense_cells, grid.keys, "left_semi")
            )
            self._levels = _build_nested_grids(self._crowded, grid, limits.refined)

    def pairs(self, queries: DataFrame) -> DataFrame:
        """Join each query to every target within its radius."""
        probes = frontier = self.grid.probe(queries)
        for coarse, fine in pairwise(self._levels):
            frontier = self._descend(frontier, coarse, fine).select(*probes.columns)
        return self._meet(probes, frontier, self._levels[-1])

    def nearest_candidates(
        self, queries: DataFrame, key: Sequence[str], k: int
    ) -> DataFrame:
        """Return a subset of `pairs` containing each query's `k` nearest targets, ties included."""
        distance_window = Window.partitionBy(*key).orderBy("_far")
        knn_bound = when(
            F.sum("_weight").over(distance_window) >= k,
            col("_far") + DISTANCE_TOLERANCE,
        )
        full_window = distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        probes = frontier = self.grid.probe(
            self._narrow_by_own_cells(spread(queries, *key), k)
        )
        for coarse, fine in pairwise(self._levels):
            frontier = (
                self._descend(frontier, coarse, fine)
                .withColumn("_enough", knn_bound)
                .withColumn(
                    "_radius", least("_radius", F.min("_enough").over(full_window))
                )
                .filter("_near <= _radius")
                .select(*probes.columns)
            )
        return self._meet(probes, frontier, self._levels[-1])

    def total_weight(
        self,
        queries: DataFrame,
        key: Sequence[str],
        boundary_condition: Column,
        labels: Sequence[str] = (),
    ) -> DataFrame:
        """Sum the `weight` of targets within the radius as `total`, per query and target `labels`.

        Bounding boxes fully inside the radius contribute their pre-aggregated weight.
        `boundary_condition` decides whether targets within rounding error of the radius count.
        """
        probes = frontier = self.grid.probe(spread(queries, *key))
        levels = [
            self.grid,
            *(replace(grid, labels=tuple(labels)) for grid in self._levels[1:]),
        ]
        is_contained = is_clearly_within(col("_far"))
        contained_weights = []
        for coarse, fine in pairwise(levels):
            boxes = self._descend(frontier, coarse, fine, weight="sum(weight)")
            boxes = materialize(spread(boxes.drop("_box", "_near"), *key))
            contained_weights.append(
                boxes.filter(is_contained).select(*key, *labels, "_weight")
            )
            frontier = boxes.filter(~is_contained).select(*probes.columns)
        candidates = self._meet(probes, frontier, levels[-1])
        weights = candidates.filter(
            is_clearly_within(self.grid.gap()) | boundary_condition
        )
        weights = reduce(
            DataFrame.union, contained_weights, weights.select(*key, *labels, "weight")
        )
        return weights.groupBy(*key, *labels).agg(F.sum("weight").alias("total"))

    def _narrow_by_own_cells(self, queries: DataFrame, k: int) -> DataFrame:
        """Tighten the radius of each query whose own cell has at least `k` targets.

        Its `k` nearest targets cannot lie beyond the farthest corner of that cell's bounding box.
        """
        radius = least("_radius", self.grid.far_side() + DISTANCE_TOLERANCE)
        for grid in self._levels[1:]:
            cells = grid.file(self._crowded).groupBy(*grid.keys)
            boxes = cells.agg(grid.box(), expr("count(*) AS _weight")).filter(
                f"_weight >= {k}"
            )
            indexed = queries.withColumn("_cell", grid.cell(of_query=True))
            joined = skew_join(indexed, boxes, grid.keys, "left")
            queries = joined.withColumn("_radius", radius).select(*queries.columns)
        return queries

    def _descend(
        self, frontier: DataFrame, coarse: Grid, fine: Grid, weight: str = "count(*)"
    ) -> DataFrame:
        """Expand each query's coarse cells into the child cells within its radius."""
        boxes = (
            coarse.file(self._crowded)
            .groupBy(*coarse.keys, *fine.labels, fine.cell().alias("_child"))
            .agg(fine.box(), expr(f"{weight} AS _weight"))
        )
        bounds = {
            "_cell": col("_child"),
            "_near": fine.near_side(),
            "_far": fine.far_side(),
        }
        joined = skew_join(frontier, spread(boxes), coarse.keys)
        return joined.withColumns(bounds).drop("_child").filter("_near <= _radius")

    def _meet(self, probes: DataFrame, frontier: DataFrame, finest: Grid) -> DataFrame:
        """Join `probes` to targets in sparse cells and `frontier` to targets in `finest` cells."""
        indexed = self.grid.file(self._roomy)
        if self._crowded is not None:
            probes = probes.unionByName(frontier)
            indexed = indexed.unionByName(finest.file(self._crowded))
        return skew_join(probes, indexed, self.grid.keys).filter(
            self.grid.gap() <= col("_radius")
        )


def _build_nested_grids(targets: DataFrame, grid: Grid, max_rows: int) -> list[Grid]:
    """Build successively finer grids from `grid` until no splittable cell exceeds `max_rows`."""
    levels = [grid]
    cell_counts = [grid.occupancy(targets)[0]]
    while grid.side > _MIN_CELL_SIDE:
        grid = replace(grid, side=grid.side / _FANOUT)
        n_cells, max_occupancy = grid.occupancy(targets)
        if len(levels) > 1 and n_cells - cell_counts[-2] <= _SMALL_CELL_COUNT:
            # The intermediate level adds too few cells to justify an extra join.
            del levels[-1], cell_counts[-1]
        levels.append(grid)
        cell_counts.append(n_cells)
        if max_occupancy <= max_rows:
            break
    return levels
