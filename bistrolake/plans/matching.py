"""Entity resolution jobs that match restaurants across different ids or spellings."""

from pyspark.sql import DataFrame, SparkSession

from bistrolake.operators import duplicates
from bistrolake.operators.similar_names import find_similar_names
from bistrolake.plans.inputs import Inputs


def duplicate_listing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing pairs within 100 m whose names have an edit distance of at most two."""
    return duplicates.find_duplicate_pairs(Inputs(spark, data_dir).listings)


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings transitively and choose a canonical id for each group."""
    return duplicates.find_duplicate_groups(Inputs(spark, data_dir).listings)


def similar_listing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar names regardless of location, including listings without coordinates."""
    return find_similar_names(Inputs(spark, data_dir).listings)
