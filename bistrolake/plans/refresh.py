"""The quarterly refresh pipeline, with each stage also available as a standalone job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bistrolake.operators import curation, extraction
from bistrolake.plans import stages
from bistrolake.plans.inputs import Inputs
from bistrolake.sources.warehouse import Warehouse


def full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load new runs, validate the raw table, rebuild lookups and marts, and test the marts.

    Returns the results of all checks that ran; use `quality.has_passed` for the overall status.
    A failed raw check leaves lookups and marts unchanged. A failed mart test does not roll back
    the newly published marts.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    warehouse.report("refresh", outcome="unfinished")
    stages.load_runs(warehouse, inputs.raw, inputs.pages)

    raw = warehouse.raw.read()
    raw_report, raw_passed = stages.check_raw(warehouse, raw)
    if not raw_passed:
        warehouse.report("refresh", outcome="failed", last_stage="raw_checks")
        return raw_report

    aliases, known_cities = stages.reload_lookups(warehouse, inputs)
    stages.publish_marts(warehouse, raw, aliases)
    mart_report, marts_passed = stages.check_marts(warehouse, known_cities)
    outcome = "succeeded" if marts_passed else "failed"
    warehouse.report("refresh", outcome=outcome, last_stage="mart_checks")
    return raw_report.unionByName(mart_report)


def extract_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract each completed run's listings in fetch order, and log why the other runs failed."""
    pages = Inputs(spark, data_dir).pages
    cells, runs = stages.record_runs(
        Warehouse.open(spark, target), pages, ["id", "name"]
    )
    return extraction.extract_listings(cells, runs.filter("verdict != 'failed'"))


def load_raw_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Idempotently append accepted runs to the raw table and return their rows."""
    inputs = Inputs(spark, data_dir)
    return stages.load_runs(Warehouse.open(spark, target), inputs.raw, inputs.pages)


def load_city_lookups(
    spark: SparkSession, csv_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite both lookups from `city_aliases.csv` and `known_cities.csv`, and count their rows.

    All later jobs on the warehouse read their lookups from these files, including manual edits.
    """
    aliases, known_cities = stages.load_manual_lookups(
        Warehouse.open(spark, target), csv_dir
    )
    entries = aliases.selectExpr(
        "'city_aliases' AS lookup", "raw_city AS city", "canonical_city"
    )
    entries = entries.union(known_cities.selectExpr("'known_cities'", "city", "NULL"))
    return entries.groupBy(*entries.columns).agg(expr("count(*) AS n_rows"))


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the `staged_listings` view: each listing's latest snapshot, with a cleaned city."""
    return stages.publish_staged(Inputs(spark, data_dir).raw)


def map_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the `mapped_listings` view: staged listings with canonical city names."""
    inputs = Inputs(spark, data_dir)
    return stages.publish_mapped(inputs.raw, inputs.aliases)


def build_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the dimension of active restaurants, with category titles and a popularity score."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    aliases, _ = stages.resolve_lookups(warehouse, inputs)
    return stages.publish_dimension(
        warehouse, stages.load_history(warehouse, inputs), aliases
    )


def build_opening_hours(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish one row per restaurant and weekly opening period."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    if warehouse.dimension.exists():
        return stages.publish_hours(warehouse, warehouse.dimension.read())
    aliases, _ = stages.resolve_lookups(warehouse, inputs)
    dimension = curation.dimension_from_raw(
        stages.load_history(warehouse, inputs), aliases
    )
    return stages.publish_hours(warehouse, dimension)


def rebuild_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild both views and both marts without loading new runs, and return metrics per layer."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    raw, (aliases, _) = stages.load_history(warehouse, inputs), stages.resolve_lookups(
        warehouse, inputs
    )
    dimension, hours = stages.publish_marts(warehouse, raw, aliases)
    layers = [
        (
            "staged",
            "view",
            spark.table(stages.STAGED_VIEW),
            "id",
            "count(DISTINCT city)",
        ),
        (
            "mapped",
            "view",
            spark.table(stages.MAPPED_VIEW),
            "id",
            "count(DISTINCT city)",
        ),
        ("dimension", "table", dimension, "id", "count(DISTINCT city)"),
        ("hours", "table", hours, "restaurant_id", "bigint(NULL)"),
    ]
    layer_metrics = [
        df.selectExpr(
            f"'{layer}' AS layer",
            f"'{materialization}' AS stored_as",
            "count(*) AS n_rows",
            f"count(DISTINCT {key_column}) AS n_ids",
            f"{city_count_sql} AS n_cities",
        )
        for layer, materialization, df, key_column, city_count_sql in layers
    ]
    return reduce(DataFrame.unionByName, layer_metrics)
