"""Jobs that compute approximate aggregates in one cheap pass, with a small, known error."""

from pyspark.sql import DataFrame, SparkSession

from bistrolake.operators import sketches
from bistrolake.plans.inputs import Inputs
from bistrolake.sources.warehouse import Warehouse


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish sketches per city and quarter, and use them to estimate distinct restaurants."""
    sketches_df = sketches.city_quarter_sketches(Inputs(spark, data_dir).raw)
    published = Warehouse.open(spark, target).publish(
        "city_quarter_sketches", sketches_df
    )
    return sketches.estimate_distinct_listings(published)


def approx_quarter_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of restaurants shared by each pair of quarterly collections."""
    return sketches.estimate_quarter_overlap(Inputs(spark, data_dir).raw)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate popularity score percentiles per category."""
    return sketches.estimate_score_quantiles(Inputs(spark, data_dir).listings)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids, names and cities that occur in more than 0.2% of raw history rows."""
    return sketches.find_frequent_values(Inputs(spark, data_dir).raw)
