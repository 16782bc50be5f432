"""Geospatial jobs that relate restaurants to neighborhoods and to each other by distance."""

from pyspark.sql import DataFrame, SparkSession

from bistrolake.operators import neighborhoods, proximity
from bistrolake.plans.inputs import Inputs


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restaurants in each neighborhood that the search cells do not cover."""
    inputs = Inputs(spark, data_dir)
    return neighborhoods.coverage_gaps(inputs.listings, inputs.anchors)


def split_dense_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subdivide search cells until each cell's known restaurants fit on one results page."""
    inputs = Inputs(spark, data_dir)
    return neighborhoods.split_dense_cells(inputs.listings, inputs.anchors)


def neighborhood_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most popular restaurants within the radius of each anchor."""
    inputs = Inputs(spark, data_dir)
    return neighborhoods.neighborhood_leaders(inputs.listings, inputs.anchors)


def nearest_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each restaurant to the nearest neighborhood."""
    inputs = Inputs(spark, data_dir)
    return neighborhoods.nearest_anchor(inputs.listings, inputs.anchors)


def nearest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each restaurant's five nearest competitors within 1 km."""
    return proximity.find_nearest_competitors(Inputs(spark, data_dir).listings)


def open_alternatives_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three popular open alternatives near each restaurant closed at request time."""
    inputs = Inputs(spark, data_dir)
    return proximity.find_open_alternatives(inputs.listings, inputs.requests)


def restaurant_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into dense districts as candidates for new neighborhoods."""
    return proximity.cluster_restaurant_districts(Inputs(spark, data_dir).listings)
