"""Machine learning jobs. Predictions are out of sample and are reported with evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from bistrolake.learning import (
    attributes,
    closure_risk,
    clusters,
    recommendations,
    review_forecast,
)
from bistrolake.learning.naive_bayes import compute_hit_rates
from bistrolake.plans.inputs import Inputs
from bistrolake.sources.warehouse import Warehouse


def predict_price_tier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each restaurant's price tier and return it alongside the known tier."""
    tiers = attributes.predict_price_tiers(Inputs(spark, data_dir).listings)
    Warehouse.open(spark, target).report(
        "price_tier_accuracy", **compute_hit_rates(tiers)
    )
    return tiers.selectExpr(
        "id", "get(labels, 0) AS known_tier", "predicted AS predicted_tier"
    )


def suggest_categories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict a category from each name, so that filters can match uncategorised listings."""
    titles = attributes.predict_categories(Inputs(spark, data_dir).listings)
    Warehouse.open(spark, target).report(
        "category_hit_rate", **compute_hit_rates(titles)
    )
    return titles.selectExpr(
        "id", "labels AS known_titles", "predicted AS suggested_title"
    )


def predict_closure_risk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict next-quarter closure risk for each restaurant and quarter."""
    risks = closure_risk.closure_risk(Inputs(spark, data_dir).raw)
    Warehouse.open(spark, target).report(
        "closure_risk_quality", **closure_risk.evaluate_closure_risk(risks)
    )
    return risks


def forecast_review_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Forecast each restaurant's review count for the latest quarter from earlier quarters."""
    forecasts = review_forecast.forecast_reviews(Inputs(spark, data_dir).raw)
    error_metrics = review_forecast.evaluate_forecasts(forecasts)
    Warehouse.open(spark, target).report("review_forecast_errors", **error_metrics)
    return forecasts


def propose_anchors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster restaurants by location and publish ten proposed search anchors per city."""
    assignments, anchors = clusters.propose_anchors(Inputs(spark, data_dir).restaurants)
    Warehouse.open(spark, target).publish("proposed_anchors", anchors)
    return assignments


def opening_pattern_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish eight typical weekly opening patterns and assign each restaurant to one."""
    assignments, patterns = clusters.opening_patterns(Inputs(spark, data_dir).listings)
    Warehouse.open(spark, target).publish("opening_patterns", patterns)
    return assignments


def similar_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar restaurants per listing by name, category, price, hours and popularity."""
    profiles = recommendations.build_restaurant_profiles(
        Inputs(spark, data_dir).listings
    )
    return recommendations.find_most_similar(profiles)
