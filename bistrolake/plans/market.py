"""Market analysis jobs: top restaurants, prices, chains, categories and opening hours."""

from pyspark.sql import DataFrame, SparkSession

from bistrolake.functions.hours import DAY_NAMES
from bistrolake.operators import market, opening_hours
from bistrolake.operators.search import DEFAULT_TIME
from bistrolake.plans.inputs import Inputs

# 01:00, a time at which the two rules for overnight hours give different results.
EARLY_MORNING_TIME = 3600


def top_per_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most popular restaurants per city and category."""
    return market.top_per_city_category(Inputs(spark, data_dir).restaurants)


def city_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate restaurants by city and price tier, with subtotals and a grand total."""
    return market.city_price_summary(Inputs(spark, data_dir).restaurants)


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring categories for suggesting related filters."""
    return market.category_pairs(Inputs(spark, data_dir).listings)


def chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the branches of each chain, defined as three or more restaurants sharing a name."""
    return market.chain_summary(Inputs(spark, data_dir).restaurants)


def open_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants open on Monday at 01:00 and 19:00, under both rules for overnight hours."""
    listings = Inputs(spark, data_dir).listings
    monday = DAY_NAMES.index("Monday")
    return opening_hours.find_open_at_times(
        listings, monday, [EARLY_MORNING_TIME, DEFAULT_TIME]
    )


def weekly_open_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open restaurants per city and hour of the week."""
    return opening_hours.build_weekly_heatmap(Inputs(spark, data_dir).restaurants)


def weekly_open_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each restaurant's weekly open minutes, counting overlaps once."""
    return opening_hours.weekly_minutes(Inputs(spark, data_dir).listings)
