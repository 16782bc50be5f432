"""The stages of a warehouse refresh. Every stage is idempotent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bistrolake.operators import curation, extraction, gates, merging, paging, quality
from bistrolake.plans.inputs import Inputs
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.parallel import run_concurrently, repartition_small_scan
from bistrolake.sources import files, seeds
from bistrolake.sources.keyed_table import KeyedTable
from bistrolake.sources.schemas import RAW_LISTINGS
from bistrolake.sources.scratch import materialize, materialize_as_table
from bistrolake.sources.sinks import publish_view
from bistrolake.sources.warehouse import Warehouse

STAGED_VIEW = "staged_listings"
MAPPED_VIEW = "mapped_listings"

# The city aliases and the known cities.
Lookups = tuple[DataFrame, DataFrame]

_LOOKUP_FOLDER = "lookup_folder"


def record_runs(
    warehouse: Warehouse, pages: DataFrame, fields: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Replay a response log, upsert its runs into the run log, and return the cells and runs."""
    cells = paging.replay_paging(pages, fields)
    runs = materialize(paging.assess_runs(cells))
    warehouse.run_log.upsert(runs)
    return cells, runs


def load_runs(warehouse: Warehouse, history: DataFrame, pages: DataFrame) -> DataFrame:
    """Load the history and response log into the raw table and return the accepted runs' rows.

    Responses can arrive days late. If they change a run that is already loaded, a single commit
    replaces its rows, or deletes them if the run is no longer accepted.
    """
    raw = warehouse.raw

    def import_history() -> int:
        raw.import_history(history)
        return raw.next_ingest_seq()

    first_seq, (cells, runs) = run_concurrently(
        warehouse.spark, import_history, lambda: record_runs(warehouse, pages)
    )
    pending = runs.filter("version IS NOT NULL")
    replacing = False
    if raw.has_runs():
        stored = raw.runs().selectExpr(
            "run_id", "struct(version, first_response) AS stored"
        )
        joined = runs.join(stored, "run_id", "left")
        pending = materialize(joined.filter("version IS DISTINCT FROM stored.version"))
        superseded = pending.filter("stored.version IS NOT NULL")
        if replacing := not superseded.isEmpty():
            _require_complete_runs(superseded, pages)
    if not pending.isEmpty():
        rows = extraction.build_raw_rows(
            pages, cells, pending.filter("version IS NOT NULL"), first_seq
        )
        raw.append_runs(rows, pending, replacing)
    return skew_join(
        raw.read(), runs.filter("verdict = 'accepted'"), ["run_id"], "left_semi"
    )


def _require_complete_runs(superseded: DataFrame, pages: DataFrame) -> None:
    """Raise if the log is missing the first response of a superseded run.

    Replacing a run from a log that contains only its late responses would lose the early ones.
    """
    first_responses = superseded.selectExpr(
        "run_id", "stored.first_response AS response_id"
    )
    if missing := first_responses.join(pages, "response_id", "left_anti").first():
        raise ValueError(
            f"Run {missing.run_id} has changed, but the log lacks responses that it was loaded from."
        )


def load_history(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Return the warehouse's raw table plus any input history that it does not contain yet."""
    return warehouse.raw.with_history(inputs.raw)


def resolve_lookups(warehouse: Warehouse, inputs: Inputs) -> Lookups:
    """Reload and return the warehouse's manual lookups, falling back to the input lookups."""
    csv_dir = warehouse.recall(_LOOKUP_FOLDER)
    return (
        load_manual_lookups(warehouse, csv_dir)
        if csv_dir
        else (inputs.aliases, inputs.known_cities)
    )


def load_manual_lookups(warehouse: Warehouse, csv_dir: str) -> Lookups:
    """Overwrite both lookups from CSV files and save `csv_dir` as the source for future loads."""
    stored = _replace_lookups(warehouse, *seeds.load_lookups(warehouse.spark, csv_dir))
    warehouse.remember(_LOOKUP_FOLDER, files.qualify_path(warehouse.spark, csv_dir))
    return stored


def reload_lookups(warehouse: Warehouse, inputs: Inputs) -> Lookups:
    """Overwrite both lookups with the result of `resolve_lookups` and return the stored tables."""
    lookups = resolve_lookups(warehouse, inputs)
    return (
        lookups
        if warehouse.recall(_LOOKUP_FOLDER)
        else _replace_lookups(warehouse, *lookups)
    )


def _replace_lookups(
    warehouse: Warehouse, aliases: DataFrame, known_cities: DataFrame
) -> Lookups:
    aliases, known_cities = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish("city_aliases", aliases),
        lambda: warehouse.publish("known_cities", known_cities),
    )
    return aliases, known_cities


def publish_staged(raw: DataFrame) -> DataFrame:
    """Expose the staged layer as a view."""
    return publish_view(curation.stage_listings(raw), STAGED_VIEW)


def publish_mapped(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Expose the staged and mapped layers as views and return the mapped layer."""
    return publish_view(
        curation.canonicalize(publish_staged(raw), aliases), MAPPED_VIEW
    )


def publish_dimension(
    warehouse: Warehouse, raw: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Rebuild both views and the dimension from the full history; return the stored dimension."""
    warehouse.dimension.overwrite(
        curation.build_dimension(publish_mapped(raw, aliases))
    )
    warehouse.mark_merged(warehouse.dimension, warehouse.raw.n_loads())
    return warehouse.dimension.read()


def publish_hours(warehouse: Warehouse, dimension: DataFrame) -> DataFrame:
    """Rebuild the hours mart and return the stored table."""
    warehouse.hours.overwrite(curation.build_hours(dimension))
    warehouse.mark_merged(warehouse.hours, warehouse.loads_merged(warehouse.dimension))
    return warehouse.hours.read()


def publish_marts(
    warehouse: Warehouse, raw: DataFrame, aliases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the dimension, then the hours table from it, and return both stored tables."""
    dimension = publish_dimension(warehouse, raw, aliases)
    return dimension, publish_hours(
        warehouse, repartition_small_scan(curation.filter_has_hours(dimension))
    )


def get_or_build_marts(
    warehouse: Warehouse, inputs: Inputs
) -> tuple[DataFrame, DataFrame]:
    """Return both stored marts, building them first if either is missing."""
    if warehouse.dimension.exists() and warehouse.hours.exists():
        return warehouse.dimension.read(), warehouse.hours.read()
    aliases, _ = resolve_lookups(warehouse, inputs)
    return publish_marts(warehouse, load_history(warehouse, inputs), aliases)


def get_unmerged_changes(
    warehouse: Warehouse, mart: KeyedTable, also: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Compute a mart's change set from its unmerged loads and any extra stored rows in `also`.

    Returns the snapshots that have become the latest for their listings, and the `id` of each
    listing whose rows must be replaced, including listings with no remaining snapshot.
    """
    watermark = warehouse.loads_merged(mart)
    history = warehouse.raw.read()
    incoming = warehouse.raw.read(since=watermark)
    if also is not None:
        incoming = incoming.unionByName(also)
    withdrawn_ids = warehouse.raw.withdrawn_since(watermark)
    if withdrawn_ids is not None:
        remaining = skew_join(history, withdrawn_ids.distinct(), ["id"], "left_semi")
        incoming = incoming.unionByName(remaining)
    incoming = materialize_as_table(curation.newest_snapshots(incoming))
    # Incoming rows are already the latest across unmerged loads, so only check merged loads.
    merged_rows = warehouse.raw.read({**RAW_LISTINGS, "load": "int"}).filter(
        f"load < {watermark}"
    )
    latest = merging.filter_stale_snapshots(incoming, merged_rows)
    replaced_ids = latest.select("id")
    return latest, (
        replaced_ids if withdrawn_ids is None else replaced_ids.union(withdrawn_ids)
    )


def merge_into_marts(warehouse: Warehouse, aliases: DataFrame) -> None:
    """Upsert unmerged loads into both marts, which must already exist."""
    marts = (warehouse.dimension, warehouse.hours)
    n_loads = warehouse.raw.n_loads()
    stalest_mart = min(marts, key=warehouse.loads_merged)
    if warehouse.loads_merged(stalest_mart) == n_loads:
        return
    latest, replaced_ids = get_unmerged_changes(warehouse, stalest_mart)
    restaurants = materialize(curation.dimension_from_latest(latest, aliases))
    warehouse.dimension.upsert(restaurants, remove=replaced_ids)
    warehouse.hours.upsert(
        curation.build_hours(restaurants), remove=replaced_ids.toDF("restaurant_id")
    )
    for mart in marts:
        warehouse.mark_merged(mart, n_loads)


def check_raw(warehouse: Warehouse, raw: DataFrame) -> tuple[DataFrame, bool]:
    """Run the raw quality checks, store the results, and return `(report, passed)`."""
    return _record_checks(warehouse, "raw_checks", gates.raw_checks(raw).report())


def check_marts(
    warehouse: Warehouse, known_cities: DataFrame
) -> tuple[DataFrame, bool]:
    """Validate the published marts, store the results, and return `(report, passed)`."""
    report = gates.mart_report(
        warehouse.dimension.read(), warehouse.hours.read(), known_cities
    )
    return _record_checks(warehouse, "mart_checks", report)


def _record_checks(
    warehouse: Warehouse, name: str, report: DataFrame
) -> tuple[DataFrame, bool]:
    stored = warehouse.publish(name, report)
    passed = quality.has_passed(stored)
    warehouse.report(name, verdict="passed" if passed else "failed")
    return stored, passed
