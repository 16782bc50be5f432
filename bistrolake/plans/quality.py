"""Data quality jobs that validate the raw table and marts and report violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bistrolake.operators import gates, opening_hours
from bistrolake.plans import stages
from bistrolake.plans.inputs import Inputs
from bistrolake.primitives.parallel import repartition_small_scan
from bistrolake.sources.schemas import STORED_LISTINGS
from bistrolake.sources.scratch import materialize_as_table
from bistrolake.sources.warehouse import Warehouse


def raw_quality_scan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the full raw history and record the result; see `quality.has_passed`."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    report, _ = stages.check_raw(warehouse, stages.load_history(warehouse, inputs))
    return report


def mart_quality_tests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Test the published marts and record the result; see `quality.has_passed`."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    stages.get_or_build_marts(warehouse, inputs)
    _, known_cities = stages.resolve_lookups(warehouse, inputs)
    report, _ = stages.check_marts(warehouse, known_cities)
    return report


def mart_test_failures(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List the restaurants that cause test failures or warnings in the published marts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    marts = stages.get_or_build_marts(warehouse, inputs)
    _, known_cities = stages.resolve_lookups(warehouse, inputs)
    return gates.mart_violations(*marts, known_cities)


def quarantine_raw_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Move invalid rows from the raw table to quarantine, and list all quarantined rows.

    The raw table is rewritten with only valid rows, so the quality gate no longer blocks the next
    refresh. That refresh does not reload the quarantined rows.
    """
    raw = Warehouse.open(spark, target).raw
    raw.import_history(Inputs(spark, data_dir).raw)
    checked_rows = gates.with_violations(
        repartition_small_scan(raw.read(STORED_LISTINGS))
    )
    invalid_rows = materialize_as_table(checked_rows.filter("size(faults) > 0"))
    if not invalid_rows.isEmpty():
        raw.set_aside(checked_rows.filter("size(faults) = 0"), invalid_rows)
    grouped = raw.quarantined().groupBy("ingest_seq", "id", "faults")
    return grouped.agg(expr("count(*) AS n_copies"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and distinct values in the raw columns by quarter."""
    return gates.column_profile(Inputs(spark, data_dir).raw)


def audit_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants with unparseable, duplicate, incorrectly flagged or overlapping periods."""
    return opening_hours.audit_hours(Inputs(spark, data_dir).listings)
