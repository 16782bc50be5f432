"""Overlap metrics and set cover selection for the cells of a collection run.

All functions expect cells replayed with the `id` field.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from bistrolake.operators.paging import (
    CELL_KEYS,
    assess_runs,
    explode_retained_listings,
)
from bistrolake.primitives.joins import salted_join, skew_join
from bistrolake.primitives.ordered import (
    range_partition_sorted,
    with_exclusive_prefix_sum,
)
from bistrolake.sources.scratch import materialize, materialize_as_table

# Maximum number of cells (up to 1000 ids each) for which set cover is finished in a single row.
FINAL_CELLS = 128


def count_ingest_overlap(listings: DataFrame) -> DataFrame:
    """Count fetched listings and distinct restaurants per run."""
    return listings.groupBy("run_id").agg(
        expr("count(*) AS n_fetched"), expr("count(DISTINCT id) AS n_distinct")
    )


def summarize_run_overlap(cells: DataFrame) -> DataFrame:
    """Return each run's fetched and distinct listing counts, and whether it can be loaded."""
    distinct_counts = count_ingest_overlap(explode_retained_listings(cells)).drop(
        "n_fetched"
    )
    return (
        assess_runs(cells)
        .join(distinct_counts, "run_id", "left")
        .selectExpr(
            "run_id",
            "n_cells",
            "n_fetched",
            "coalesce(n_distinct, 0) AS n_distinct",
            "n_without_id",
            "final_cap",
            "verdict",
        )
    )


def find_overlapping_cells(cells: DataFrame) -> DataFrame:
    """Return each pair of cells in a run that share a restaurant, with their Jaccard index.

    Cells are self-joined on listing id. A promoted listing appears in every cell of its run,
    so the join is salted to spread its pairs across tasks.
    """
    cell_listings = _collect_id_sets(cells).selectExpr(
        "run_id", "cell", "size(ids) AS n", "explode(ids) AS id"
    )
    a, b = (
        cell_listings.withColumnsRenamed({"cell": side, "n": f"n_{side}"})
        for side in "ab"
    )
    return (
        salted_join(a, b, ["run_id", "id"], spread_by=["a"], rows_per_salt=100)
        .filter("a < b")
        .groupBy("run_id", "a", "b", "n_a", "n_b")
        .agg(expr("count(*) AS n_shared"))
        .selectExpr(
            "run_id",
            "a.anchor_id AS anchor_a",
            "a.quadrant AS quadrant_a",
            "b.anchor_id AS anchor_b",
            "b.quadrant AS quadrant_b",
            "n_shared",
            "n_shared / (n_a + n_b - n_shared) AS jaccard",
        )
    )


def select_covering_cells(
    cells: DataFrame, final_cells: int = FINAL_CELLS
) -> DataFrame:
    """Compute a greedy set cover per run, repeatedly selecting the cell with the most new ids.

    A cell that outranks every cell it overlaps is guaranteed to be selected at its current gain,
    so large runs select such cells in batches until at most `final_cells` remain. Gains never
    increase between selections, so sorting by gain recovers the sequential greedy order.
    """
    remaining = materialize(_collect_id_sets(cells))
    selected_batches = []
    while True:
        large_runs = (
            remaining.groupBy("run_id").count().filter(f"count > {final_cells}")
        )
        if large_runs.isEmpty():
            break
        selected_batches.append(
            _run_greedy_set_cover(
                skew_join(remaining, large_runs, ["run_id"], "left_anti")
            )
        )
        large_run_cells = skew_join(remaining, large_runs, ["run_id"], "left_semi")
        best_cells, remaining = _select_locally_best_cells(large_run_cells)
        selected_batches.append(best_cells)

    selected = _run_greedy_set_cover(remaining)
    for batch in selected_batches:
        selected = selected.unionByName(batch)
    ordered = range_partition_sorted(selected, ["run_id", desc("n_added"), "cell"])
    ordered = with_exclusive_prefix_sum(ordered, "picks_before", lit(1), by=["run_id"])
    return with_exclusive_prefix_sum(
        ordered, "ids_before", col("n_added"), by=["run_id"]
    ).selectExpr(
        "run_id",
        "CAST(picks_before + 1 AS int) AS pick_no",
        "cell.*",
        "n_added",
        "ids_before + n_added AS n_covered",
    )


def _collect_id_sets(cells: DataFrame) -> DataFrame:
    """Return the distinct listing `ids` per `cell`, skipping cells with no ids."""
    ids_expr = "array_distinct(array_compact(flatten(kept_pages.listings).id)) AS ids"
    cell_expr = f"struct({', '.join(CELL_KEYS[1:])}) AS cell"
    return cells.filter("n_listings > n_without_id").selectExpr(
        "run_id", cell_expr, ids_expr
    )


def _run_greedy_set_cover(id_sets: DataFrame) -> DataFrame:
    """Run greedy set cover to completion for runs with few cells. `loss` is the negated gain."""
    entry_type = (
        "struct<loss:int,cell:struct<anchor_id:bigint,quadrant:int>,ids:array<string>>"
    )
    uncovered_ids = "array_except(other.ids, state.waiting[0].ids)"
    remaining_expr = f"""
        sort_array(filter(
            transform(
                state.waiting,
                other -> struct(-size({uncovered_ids}) AS loss, other.cell AS cell, {uncovered_ids} AS ids)),
            other -> other.loss < 0))
    """
    selected_expr = f"""
        aggregate(
            entries,
            struct(entries AS waiting, CAST(array() AS array<{entry_type}>) AS picks),
            (state, turn) -> struct(
                {remaining_expr} AS waiting,
                concat(state.picks, slice(state.waiting, 1, 1)) AS picks)
        ).picks
    """
    return (
        id_sets.groupBy("run_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(-size(ids) AS loss, cell, ids))) AS entries"
            )
        )
        .selectExpr("run_id", f"inline({selected_expr})")
        .selectExpr("run_id", "cell", "CAST(-loss AS bigint) AS n_added")
    )


def _select_locally_best_cells(id_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cells that rank first for all their ids, and the remaining uncovered id sets."""
    cell_listings = id_sets.selectExpr(
        "run_id", "cell", "size(ids) AS gain", "explode(ids) AS id"
    )
    best_cell_per_id = cell_listings.groupBy("run_id", "id").agg(
        expr("min(struct(-gain AS loss, cell)) AS best")
    )
    best_cells = materialize_as_table(
        best_cell_per_id.groupBy("run_id", "best.cell", "best.loss")
        .agg(expr("collect_list(id) AS ids"))
        .filter("size(ids) = -loss")
    )
    covered_ids = best_cells.selectExpr("run_id", "explode(ids) AS id")
    remaining = materialize_as_table(
        skew_join(cell_listings, covered_ids, ["run_id", "id"], "left_anti")
        .groupBy("run_id", "cell")
        .agg(expr("collect_list(id) AS ids"))
    )
    return (
        best_cells.selectExpr("run_id", "cell", "CAST(-loss AS bigint) AS n_added"),
        remaining,
    )
