"""Check that models beat their baselines on held-out listings and have no target leakage."""

import math
from collections import Counter
from statistics import mean, median

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from bistrolake.learning import attributes, closure_risk, naive_bayes, review_forecast
from bistrolake.learning.folds import assign_fold
from bistrolake.plans import models
from bistrolake.plans.inputs import Inputs
from tests.builders import at, categories, snapshot, write_tables
from tests.support import assert_rows, assert_results_equal, read_report, rows


def test_price_tier_model_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    tiers = models.predict_price_tier(spark, sample_dir, str(tmp_path)).collect()
    labelled = [row for row in tiers if row.known_tier]
    accuracy = mean(row.known_tier == row.predicted_tier for row in labelled)
    baseline = max(Counter(row.known_tier for row in labelled).values()) / len(labelled)
    assert accuracy > baseline + 0.15
    metrics = {
        "n_labelled": len(labelled),
        "hit_rate": accuracy,
        "commonest_label_rate": baseline,
    }
    assert read_report(tmp_path, "price_tier_accuracy") == pytest.approx(metrics)


def test_secondary_category_can_determine_price_tier(spark, tmp_path):
    raw = [
        snapshot(str(n), categories=categories("Food", title), price=price)
        for n, (title, price) in enumerate(
            [("Stalls", "$"), ("Tasting Menus", "$$$$")] * 60
        )
    ]
    tiers = models.predict_price_tier(spark, write_tables(tmp_path, raw_listings=raw))
    assert tiers.where("known_tier = predicted_tier").count() == len(raw)


def test_category_model_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    suggestions = models.suggest_categories(spark, sample_dir, str(tmp_path)).collect()
    labelled = [row for row in suggestions if row.known_titles]
    title_counts = Counter(title for row in labelled for title in row.known_titles)
    hit_rate = mean(row.suggested_title in row.known_titles for row in labelled)
    assert hit_rate > max(title_counts.values()) / len(labelled) + 0.3
    assert {row.suggested_title for row in suggestions} <= set(title_counts)
    assert read_report(tmp_path, "category_hit_rate")["hit_rate"] == pytest.approx(
        hit_rate
    )


@pytest.mark.parametrize(
    ("predict", "label", "forged", "is_predicted"),
    [
        (attributes.predict_price_tiers, "price", "'$$$'", "true"),
        (
            attributes.predict_categories,
            "category_titles",
            "array('Forged')",
            "name IS NOT NULL",
        ),
    ],
)
def test_edge_case_listings_get_predictions_without_target_leakage(
    spark, awkward_dir, predict, label, forged, is_predicted
):
    listings = Inputs(spark, awkward_dir).listings
    in_fold = assign_fold(naive_bayes.N_FOLDS) == 0
    perturbed = listings.withColumn(
        label, when(in_fold, expr(forged)).otherwise(col(label))
    )
    expected, actual = (
        predict(df).select("id", "predicted") for df in (listings, perturbed)
    )
    assert_results_equal(
        expected.dropna().select("id"), listings.where(is_predicted).select("id")
    )
    assert_results_equal(actual.where(in_fold), expected.where(in_fold))


def test_closure_risk_meets_auc_threshold_and_is_calibrated(
    spark, sample_dir, tmp_path
):
    risks = models.predict_closure_risk(spark, sample_dir, str(tmp_path)).collect()
    labelled = pd.DataFrame(
        [row.asDict() for row in risks if row.closed_next is not None]
    )
    n_closed = labelled.closed_next.sum()
    rank_sum = labelled.risk.rank()[labelled.closed_next].sum()
    auc = (rank_sum - n_closed * (n_closed + 1) / 2) / (
        n_closed * (len(labelled) - n_closed)
    )
    assert auc > 0.72
    assert labelled.risk.mean() == pytest.approx(labelled.closed_next.mean(), abs=0.005)
    assert read_report(tmp_path, "closure_risk_quality")["auc"] == pytest.approx(
        auc, abs=0.005
    )


def test_closure_risk_has_no_target_leakage_on_edge_cases(spark, awkward_dir):
    raw = Inputs(spark, awkward_dir).raw
    in_fold = assign_fold(closure_risk.N_FOLDS) == 0
    cutoff = at("2024-07-01")
    is_perturbed = in_fold & (col("ingestion_timestamp") >= cutoff)
    perturbed = raw.withColumn(
        "is_closed", when(is_perturbed, True).otherwise(col("is_closed"))
    )
    expected, actual = (
        closure_risk.closure_risk(history) for history in (raw, perturbed)
    )
    assert all(0 < row.risk < 1 for row in expected.collect())
    before_cutoff = in_fold & (col("quarter_start") < cutoff.date())
    assert_results_equal(
        *(
            risks.where(before_cutoff).drop("closed_next")
            for risks in (actual, expected)
        )
    )


def test_closure_labels_require_consecutive_quarters(spark, tmp_path):
    raw = [
        snapshot("next", "2024-12-31"),
        snapshot("next", "2025-01-01", is_closed=True),
    ]
    raw += [
        snapshot("gap", "2024-09-30"),
        snapshot("gap", "2025-01-01", is_closed=True),
    ]
    risks = models.predict_closure_risk(spark, write_tables(tmp_path, raw_listings=raw))
    labels = risks.where("risk BETWEEN 0 AND 1").select("id", "closed_next")
    assert_rows(labels, [("next", True), ("gap", None)])


def test_forecast_beats_no_growth_baseline(spark, sample_dir, tmp_path):
    labelled = (
        models.forecast_review_counts(spark, sample_dir, str(tmp_path))
        .dropna()
        .collect()
    )
    median_error = median(abs(row.forecast - row.actual_count) for row in labelled)
    assert median_error < 0.6 * median(
        abs(row.last_count - row.actual_count) for row in labelled
    )
    report = read_report(tmp_path, "review_forecast_errors")
    assert report["median_error"] == pytest.approx(median_error, rel=0.05)


def test_forecast_has_no_target_leakage_on_edge_cases(spark, awkward_dir):
    raw = Inputs(spark, awkward_dir).raw
    factor = when(col("ingestion_timestamp") >= at("2025-07-01"), 1000).otherwise(1)
    perturbed = raw.withColumn("review_count", col("review_count") * factor)
    expected = rows(review_forecast.forecast_reviews(raw).drop("actual_count"))
    assert all(0 <= forecast < math.inf for *_, forecast in expected)
    assert_rows(
        review_forecast.forecast_reviews(perturbed).drop("actual_count"), expected
    )


def test_forecast_uses_global_growth_rate_with_one_step_of_history(spark, tmp_path):
    raw = [
        snapshot(f"r{index}", timestamp, review_count=999 + step * (99 + index))
        for index in range(3)
        for step, timestamp in enumerate(["2024-01-01", "2024-04-01", "2024-07-01"])
    ]
    forecasts = models.forecast_review_counts(
        spark, write_tables(tmp_path, raw_listings=raw)
    )
    growth = [row.forecast / row.last_count for row in forecasts.collect()]
    assert growth == pytest.approx([1.1] * 3, abs=0.001)


def test_forecast_falls_back_to_last_count_without_training_data(spark, tmp_path):
    raw = [
        snapshot("a", "2024-01-01"),
        snapshot("a", review_count=30),
        snapshot("only now"),
    ]
    raw += [
        snapshot("gone", "2024-01-01"),
        snapshot("gone", "2026-01-01", review_count=-1),
    ]
    forecasts = models.forecast_review_counts(
        spark, write_tables(tmp_path, raw_listings=raw)
    )
    assert_rows(forecasts, [("a", 10, 30, 10.0), ("gone", 10, None, 10.0)])
