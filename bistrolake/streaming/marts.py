"""Streaming jobs that update the marts and city metrics as snapshots arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bistrolake.functions.listing import popularity_score
from bistrolake.operators import city_totals, curation
from bistrolake.operators.history import latest_snapshot_agg
from bistrolake.plans import stages
from bistrolake.plans.inputs import Inputs
from bistrolake.sources.readers import stream_input
from bistrolake.sources.schemas import DIMENSION, RAW_LISTINGS
from bistrolake.sources.warehouse import Warehouse
from bistrolake.streaming.runner import ID_BUCKETS, read_or_empty, run_stream

_CONTRIBUTION_FIELDS = {
    name: DIMENSION[name] for name in ("id", "city", "rating", "popularity_score")
}


def stream_dimension_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert, update and delete restaurants in the dimension as their snapshots arrive."""
    warehouse, aliases = _open_warehouse(spark, data_dir, target)

    def process_batch(latest: DataFrame, _: int) -> None:
        warehouse.dimension.upsert(
            curation.dimension_from_latest(latest, aliases), remove=latest
        )

    run_stream(
        warehouse,
        "restaurants",
        _stream_latest_snapshots(spark, data_dir, *RAW_LISTINGS),
        process_batch,
    )
    return read_or_empty(warehouse.dimension)


def stream_hours_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace or delete all opening periods of a restaurant as its snapshots arrive."""
    warehouse, aliases = _open_warehouse(spark, data_dir, target)

    def process_batch(latest: DataFrame, _: int) -> None:
        periods = curation.build_hours(_map_operating_listings(latest, aliases))
        warehouse.hours.upsert(periods, remove=latest.selectExpr("id AS restaurant_id"))

    snapshots = _stream_latest_snapshots(
        spark, data_dir, "id", "is_closed", "city", "business_hours"
    )
    run_stream(warehouse, "opening_hours", snapshots, process_batch)
    return read_or_empty(warehouse.hours)


def stream_city_kpis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update each city's restaurant count and mean scores as snapshots arrive.

    Each batch retracts its listings' previous contributions, reading only their buckets, and adds
    their new ones. Other restaurants are not reprocessed.
    """
    warehouse, aliases = _open_warehouse(spark, data_dir, target)
    contributions = warehouse.keyed_table(
        "city_contributions", _CONTRIBUTION_FIELDS, ["id"], ID_BUCKETS
    )
    totals_fields = {**city_totals.TOTALS_FIELDS, "batch": "bigint"}
    totals = warehouse.keyed_table("city_totals", totals_fields, ["city"])
    metrics = warehouse.keyed_table(
        "city_figures", city_totals.METRICS_FIELDS, ["city"]
    )
    score = popularity_score(col("rating"), col("review_count"))

    def process_batch(latest: DataFrame, batch_id: int) -> None:
        scored = _map_operating_listings(latest, aliases).withColumn(
            "popularity_score", score
        )
        # Write the totals first, tagged with the batch id, so a replay is not double-counted.
        current_totals = read_or_empty(totals)
        if current_totals.filter(f"batch = {batch_id}").isEmpty():
            previous = read_or_empty(contributions, near=latest).join(
                latest, "id", "left_semi"
            )
            updated = city_totals.update_totals(
                current_totals, added=scored, withdrawn=previous
            )
            totals.overwrite(updated.selectExpr("*", f"{batch_id}L AS batch"))
        contributions.upsert(scored, remove=latest)
        metrics.overwrite(city_totals.compute_city_metrics(totals.read()))

    columns = ("id", "is_closed", "city", "rating", "review_count")
    run_stream(
        warehouse,
        "city_figures",
        _stream_latest_snapshots(spark, data_dir, *columns),
        process_batch,
    )
    return read_or_empty(metrics)


def _open_warehouse(
    spark: SparkSession, data_dir: str, target: str | None
) -> tuple[Warehouse, DataFrame]:
    """Open the warehouse and return it with its city aliases."""
    warehouse = Warehouse.open(spark, target)
    aliases, _ = stages.resolve_lookups(warehouse, Inputs(spark, data_dir))
    return warehouse, aliases


def _stream_latest_snapshots(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Emit the latest snapshot for each listing in a batch, which may come from an earlier batch.

    State holds one row per listing, including closed ones, so a late row cannot reopen them.
    """
    snapshots = curation.drop_null_keys(
        stream_input(spark, data_dir, "raw_listings"), ["id"]
    )
    return snapshots.groupBy("id").agg(latest_snapshot_agg(*columns)).select("newest.*")


def _map_operating_listings(latest: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean operating listings and canonicalize their cities, giving one row per dimension row."""
    return curation.canonicalize(
        curation.clean_snapshots(curation.keep_operating(latest)), aliases
    )
