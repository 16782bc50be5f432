"""Jobs for maintaining the city alias and known city lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from bistrolake.operators import cities, proximity
from bistrolake.plans import stages
from bistrolake.plans.inputs import Inputs
from bistrolake.sources import seeds
from bistrolake.sources.scratch import materialize
from bistrolake.sources.warehouse import Warehouse


def clean_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned name for each city spelling in the raw history."""
    return cities.city_spellings(Inputs(spark, data_dir).raw)


def unknown_city_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown cities in the dimension for review, without failing or dropping rows."""
    inputs = Inputs(spark, data_dir)
    return cities.unknown_city_review(inputs.dimension, inputs.known_cities)


def suggest_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an alias mapping each unknown city to the closest matching known city."""
    unknown_cities = unknown_city_review(spark, data_dir)
    return cities.suggest_aliases(unknown_cities, Inputs(spark, data_dir).known_cities)


def apply_lookup_edits(
    spark: SparkSession, data_dir: str, csv_dir: str, target: str | None = None
) -> DataFrame:
    """Append high-confidence aliases to the seed file, then rebuild and test both marts.

    Returns row counts per city before and after. Existing alias keys are never appended, so the
    job is safe to rerun after an interruption. Later jobs on the warehouse use the same seed files.
    """
    warehouse = Warehouse.open(spark, target)
    raw = stages.load_history(warehouse, Inputs(spark, data_dir))
    aliases, known_cities = stages.load_manual_lookups(warehouse, csv_dir)
    before, _ = stages.publish_marts(warehouse, raw, aliases)
    new_aliases = materialize(
        cities.infer_confident_aliases(before, aliases, known_cities)
    )
    seeds.append_to_seed(
        new_aliases.orderBy("raw_city"), f"{csv_dir}/{seeds.ALIAS_FILE}"
    )

    aliases, known_cities = stages.load_manual_lookups(warehouse, csv_dir)
    after, _ = stages.publish_marts(warehouse, raw, aliases)
    stages.check_marts(warehouse, known_cities)
    return materialize(
        cities.compare_city_counts(before, after, new_aliases, known_cities)
    )


def audit_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alias keys that cause join fan-out, conflict, chain, have bad targets or are unused."""
    inputs = Inputs(spark, data_dir)
    return cities.audit_aliases(inputs.aliases, inputs.known_cities, inputs.staged)


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its final name, following multi-hop chains, and detect cycles."""
    inputs = Inputs(spark, data_dir)
    return cities.resolve_alias_chains(inputs.aliases, inputs.staged)


def fill_missing_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a city for restaurants without a known one, using nearest-neighbor voting."""
    inputs = Inputs(spark, data_dir)
    return proximity.fill_missing_cities(inputs.restaurants, inputs.known_cities)
