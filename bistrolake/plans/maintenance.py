"""Table maintenance jobs run between refreshes: merges, repairs, compaction and backfills."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bistrolake.operators import curation, gaps, history, merging
from bistrolake.plans import stages
from bistrolake.plans.inputs import Inputs
from bistrolake.primitives.parallel import run_concurrently
from bistrolake.sources import files
from bistrolake.sources.keyed_table import KeyedTable
from bistrolake.sources.schemas import DIMENSION
from bistrolake.sources.scratch import materialize, materialize_as_table
from bistrolake.sources.sinks import commit_folder, find_commit_metadata, read_committed
from bistrolake.sources.warehouse import Warehouse


def merge_new_runs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge new runs into the published dimension, applying inserts, updates and deletes.

    If the target has no dimension, it is first bootstrapped from the raw history.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    table, (aliases, _) = warehouse.dimension, stages.resolve_lookups(warehouse, inputs)

    def build_mart(raw: DataFrame) -> DataFrame:
        return curation.dimension_from_raw(raw, aliases)

    incoming = _bootstrap_mart_and_load_runs(table, build_mart, inputs, warehouse)
    latest, replaced_ids = stages.get_unmerged_changes(warehouse, table, also=incoming)
    ids = incoming.select("id").distinct()
    before = table.read().join(ids, "id", "left_semi")
    table.upsert(curation.dimension_from_latest(latest, aliases), remove=replaced_ids)
    warehouse.mark_merged(table, warehouse.raw.n_loads())

    latest_incoming = latest.join(incoming, ["run_id", "fetch_order"], "left_semi")
    flagged_ids = ids.join(
        latest_incoming.selectExpr("id", "true AS is_newest"), "id", "left"
    )
    return merging.classify_merge_actions(
        flagged_ids, before, table.read().join(ids, "id", "left_semi")
    )


def merge_opening_hours(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the opening periods of re-collected restaurants whose hours have changed.

    If the target has no hours table, it is first bootstrapped from the raw history.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    table, (aliases, _) = warehouse.hours, stages.resolve_lookups(warehouse, inputs)

    def build_mart(raw: DataFrame) -> DataFrame:
        return curation.build_hours(curation.dimension_from_raw(raw, aliases))

    _bootstrap_mart_and_load_runs(table, build_mart, inputs, warehouse)
    latest, replaced_ids = stages.get_unmerged_changes(warehouse, table)
    join_key = "restaurant_id"
    before = table.read().join(replaced_ids.toDF(join_key), join_key, "left_semi")
    # Repartition because an input split of compressed snapshots holds too many opening periods for
    # one task to compare.
    restaurants = curation.dimension_from_latest(latest.repartition("id"), aliases)
    after = materialize(curation.build_hours(restaurants))
    changes = materialize(merging.diff_opening_hours(before, after))
    table.upsert(after.join(changes, join_key, "left_semi"), remove=changes)
    warehouse.mark_merged(table, warehouse.raw.n_loads())
    return changes


def reconcile_marts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rebuild the hours table from the dimension and return the mismatches found beforehand.

    A refresh interrupted between its two mart writes leaves an updated dimension with stale hours.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    dimension = warehouse.dimension.read()
    mismatches = materialize(
        merging.find_hours_mismatches(dimension, warehouse.hours.read())
    )
    rebuilt_hours = stages.publish_hours(warehouse, dimension)
    if not merging.find_orphaned_hours(dimension, rebuilt_hours).isEmpty():
        raise RuntimeError(
            "The rebuilt hours table has orphans. Is another job writing to it?"
        )
    return mismatches


def compact_raw_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the history with one snapshot per listing and quarter, which yields identical marts."""
    warehouse = Warehouse.open(spark, target)
    compacted = history.compact_history(
        stages.load_history(warehouse, Inputs(spark, data_dir))
    )
    published = warehouse.publish("compacted_raw", compacted, ["quarter_start"])
    return published.select(
        "id",
        "quarter_start",
        "ingest_seq",
        "ingestion_timestamp",
        "rating",
        "review_count",
        "is_closed",
        "n_rows",
    )


def fill_gaps_from_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each listing's latest snapshot with missing values forward-filled.

    Writes to `completed_listings` and leaves the raw history unchanged.
    """
    warehouse = Warehouse.open(spark, target)
    raw = stages.load_history(warehouse, Inputs(spark, data_dir))
    return warehouse.publish("completed_listings", gaps.fill_gaps(raw))


def quarterly_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    redo: Sequence[date] = (),
) -> DataFrame:
    """Backfill quarter-end snapshots of the dimension and return city metrics by quarter.

    Each quarter's partition is committed separately with a fingerprint of its input rows and
    aliases, and is rebuilt only if the fingerprint changes or the quarter is listed in `redo`.
    An interrupted backfill therefore resumes where it stopped, and a late-arriving row invalidates
    only its own quarter and later ones.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    raw, (aliases, _) = stages.load_history(warehouse, inputs), stages.resolve_lookups(
        warehouse, inputs
    )
    table_path = warehouse.path("restaurants_by_quarter")
    stored_fingerprints = {
        date.fromisoformat(partition.removeprefix("quarter_start=")): files.read_text(
            spark, path
        )
        for partition, path in find_commit_metadata(spark, table_path, "inputs").items()
    }
    fingerprints = history.quarter_fingerprints(raw, aliases)
    pending = [
        q
        for q in fingerprints
        if q in redo or stored_fingerprints.get(q) != fingerprints[q]
    ]
    if pending:
        intervals = materialize_as_table(history.dimension_intervals(raw, aliases))

        def rebuild_partition(quarter: date) -> None:
            df = history.dimension_as_of(intervals, quarter)
            commit_folder(
                df,
                f"{table_path}/quarter_start={quarter}",
                {"inputs": fingerprints[quarter]},
            )

        run_concurrently(
            spark, *(partial(rebuild_partition, quarter) for quarter in pending)
        )
    stored = read_committed(spark, table_path, {**DIMENSION, "quarter_start": "date"})
    return history.city_metrics_by_quarter(
        stored.filter(stored.quarter_start.isin(*fingerprints))
    )


def _bootstrap_mart_and_load_runs(
    mart: KeyedTable,
    build_mart: Callable[[DataFrame], DataFrame],
    inputs: Inputs,
    warehouse: Warehouse,
) -> DataFrame:
    """Bootstrap a missing mart from the history, then load the logged runs and return their rows.

    This ensures the raw table retains every merged snapshot, including those of closed listings.
    """
    if not mart.exists():
        warehouse.raw.import_history(inputs.raw)
        mart.overwrite(build_mart(warehouse.raw.read()))
        warehouse.mark_merged(mart, warehouse.raw.n_loads())
    return stages.load_runs(warehouse, inputs.raw, inputs.pages)
