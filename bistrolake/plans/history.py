"""Jobs that track listing changes over time."""

from pyspark.sql import DataFrame, SparkSession

from bistrolake.operators import history
from bistrolake.plans.inputs import Inputs
from bistrolake.sources.warehouse import Warehouse


def listing_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each listing's change history as SCD Type 2 versions with validity intervals."""
    versions = history.listing_versions(Inputs(spark, data_dir).raw)
    return Warehouse.open(spark, target).publish("listing_versions", versions)


def listing_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each map request to the restaurant's listing as of the request time."""
    inputs = Inputs(spark, data_dir)
    return history.listing_at_request_time(inputs.raw, inputs.requests)


def openings_and_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, closed and reopened restaurants per quarter and city."""
    return history.openings_and_closures(Inputs(spark, data_dir).raw)


def stale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active listings that have not been collected for six months."""
    return history.stale_listings(Inputs(spark, data_dir).raw)


def popularity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 restaurants in each quarter by popularity score increase."""
    return history.popularity_movers(Inputs(spark, data_dir).raw)
