"""Exact k-nearest-neighbour search within groups of any density.

Large groups are split at quantiles into *blocks* of bounded size. Each point searches its own
block first, then only those blocks that lie within the distance of its current k-th neighbour.
Distances are compared inside the tasks, so only points and their nearest neighbours are shuffled,
never candidate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from bistrolake.primitives.grid import DISTANCE_TOLERANCE, CellLimits
from bistrolake.primitives.in_task import find_nearest_in_blocks
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.parallel import get_partition_count_for_rows
from bistrolake.primitives.ranking import top_k_per_group
from bistrolake.sources.scratch import materialize_as_table

_PARTS_PER_SPLIT = 4


def find_nearest_in_groups(
    points: DataFrame, dimensions: int, k: int, limits: CellLimits
) -> DataFrame:
    """Return rows of `id`, `group` and up to `k` `neighbours` with their distances (`gaps`).

    `points` must have a bigint `group`, a string `id` unique within the group, a finite `position`
    and an `asks` flag marking query points. A query point gets one row per block searched. Together
    these rows include its `k` nearest neighbours in the group, with ties broken by the lowest id.
    Blocks have at most `limits.crowded` points, which a task searches in chunks of `limits.refined`.
    """
    # Among points at the same position, only the first k + 1 can be a nearest neighbour.
    candidates = materialize_as_table(
        top_k_per_group(points, ["group", "position"], ["id"], k + 1)
    )
    n_points = candidates.count()
    levels = _compute_splits(candidates, dimensions, limits.crowded)
    members = _assign_blocks(candidates, levels).selectExpr(
        "id",
        "group",
        "position",
        "block",
        "true AS is_member",
        "IF(asks, double('inf'), NULL) AS radius",
    )
    chunk_size = limits.refined

    def search_blocks(df: DataFrame) -> DataFrame:
        # Batch small blocks into one UDF call, since the call overhead would otherwise dominate.
        batch = pmod(xxhash64("block"), lit(1 + 4 * n_points // limits.crowded))
        return (
            df.withColumn("batch", batch)
            .repartition(
                get_partition_count_for_rows(points.sparkSession, n_points), "batch"
            )
            .groupBy("batch")
            .applyInArrow(
                lambda table: find_nearest_in_blocks(table, k, chunk_size),
                "id string, group long, position array<double>, block long, "
                "neighbours array<string>, gaps array<double>",
            )
        )

    matches = search_blocks(members)
    if levels:
        matches = materialize_as_table(matches)
        radius = f"coalesce(get(gaps, {k - 1}) + {DISTANCE_TOLERANCE}D, double('inf')) AS radius"
        queries = matches.selectExpr("id", "group", "position", "block AS home", radius)
        probes = (
            _assign_blocks(queries, levels, "radius")
            .filter("block != home")
            .drop("home")
        )
        targets = members.filter("block != group").withColumn(
            "radius", expr("double(NULL)")
        )
        cross_block_matches = search_blocks(
            targets.unionByName(probes.withColumn("is_member", lit(False)))
        )
        matches = matches.union(cross_block_matches)
    matches = matches.filter("size(gaps) > 0").select(
        "id", "group", "neighbours", "gaps"
    )
    return matches.union(_find_colocated_neighbours(points, candidates, k))


def _find_colocated_neighbours(
    points: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the first `k` colocated points as neighbours of each query not in `candidates`."""
    position_key = ["group", "position"]
    cutoffs = candidates.filter(f"place > {k}").selectExpr(*position_key, "id AS last")
    first_k = (
        skew_join(candidates.filter(f"place <= {k}"), cutoffs, position_key)
        .groupBy(*position_key, "last")
        .agg(expr("collect_list(id) AS neighbours"))
    )
    excluded = skew_join(
        points.filter("asks"), materialize_as_table(first_k), position_key
    ).filter("id > last")
    return excluded.selectExpr(
        "id", "group", "neighbours", f"array_repeat(0D, {k}) AS gaps"
    )


def _compute_splits(
    points: DataFrame, dimensions: int, max_rows: int
) -> list[DataFrame]:
    """Compute per-level split points along the longest axis of each block exceeding `max_rows`."""
    quantiles = ", ".join(
        f"{part / _PARTS_PER_SPLIT}D" for part in range(1, _PARTS_PER_SPLIT)
    )
    axis_template = (
        "struct(max(position[#]) - min(position[#]) AS length, # AS axis, "
        f"max(position[#]) AS high, percentile_approx(position[#], array({quantiles}), 100) AS cuts)"
    )
    axis_stats = ", ".join(
        axis_template.replace("#", str(axis)) for axis in range(dimensions)
    )
    levels: list[DataFrame] = []
    while True:
        assigned = _assign_blocks(points, levels)
        oversized = materialize_as_table(
            assigned.groupBy("block").count().filter(f"count > {max_rows}")
        )
        if oversized.isEmpty():
            return levels
        level = materialize_as_table(
            skew_join(assigned, oversized, ["block"], "left_semi")
            .groupBy("block")
            .agg(expr(f"array_max(array({axis_stats})) AS side"))
            .filter("side.length > 0")
        )
        if level.isEmpty():
            return levels
        levels.append(level)


def _assign_blocks(
    points: DataFrame, levels: Sequence[DataFrame], radius: str = "0D"
) -> DataFrame:
    """Return one row per point and `block` of its group within `radius` on every split axis."""

    def part_index_sql(sign: str) -> str:
        # The maximum always maps to the last part, so a block shrinks even if most of its points
        # are tied at that value.
        bound = f"position[side.axis] {sign} {radius}"
        above_split = (
            f"int({bound} > side.cuts[{i}])" for i in range(_PARTS_PER_SPLIT - 1)
        )
        return f"IF({bound} >= side.high, {_PARTS_PER_SPLIT - 1}, {' + '.join(above_split)})"

    assigned = points.withColumn("block", col("group"))
    for level in levels:
        assigned = (
            skew_join(assigned, level, ["block"], "left")
            .selectExpr(
                "*",
                f"explode_outer(sequence({part_index_sql('-')}, {part_index_sql('+')})) AS part",
            )
            .selectExpr(
                *points.columns,
                "IF(part IS NULL, block, xxhash64(block, part)) AS block",
            )
        )
    return assigned
