"""Cross-fitted naive Bayes on sets of string features.

The model consists of counts, so one aggregation trains it for all folds at once. It is stored as
a distributed table, so neither the vocabulary nor the labels have to fit on one machine.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from bistrolake.learning.folds import assign_fold
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.parallel import get_partition_count_for_rows
from bistrolake.sources.scratch import materialize, materialize_as_table

N_FOLDS = 5
# Pseudo-counts added to each feature, distributed according to the label priors.
SMOOTHING = 30


def predict_out_of_fold(df: DataFrame) -> DataFrame:
    """Return each row's `id`, `labels` and out-of-fold `predicted` label.

    Expects a unique `id`, `features` as distinct non-empty strings, and `labels`, which is an
    empty array for unlabelled rows. The prediction is null only if no other fold has a label.
    """
    folds_df = materialize(df.withColumn("fold", assign_fold(N_FOLDS)))
    # Add an empty-string feature to every example as a bias term; its evidence is the log prior.
    occurrences_df = folds_df.selectExpr(
        "*", "explode(array_append(features, '')) AS feature"
    )
    model_df = materialize_as_table(_train(occurrences_df))
    priors_df = model_df.filter("feature = ''").selectExpr("fold", "evidence AS prior")
    priors_df = materialize_as_table(priors_df)
    # Size partitions by feature count, since a task sorts one evidence row per example feature.
    (n_features,) = folds_df.selectExpr("coalesce(sum(size(features)), 0)").first()
    partitioned_df = folds_df.repartition(
        get_partition_count_for_rows(df.sparkSession, n_features), "id"
    )
    features_df = partitioned_df.selectExpr(
        "id", "fold", "explode(features) AS feature"
    )
    evidence_df = (
        skew_join(features_df, model_df, ["fold", "feature"])
        .groupBy("id")
        .agg(expr("collect_list(evidence) AS evidence"))
    )
    sum_maps = (
        "(a, b) -> map_zip_with(a, b, (label, x, y) -> coalesce(x, 0) + coalesce(y, 0))"
    )
    scores = f"aggregate(coalesce(evidence, array()), prior, {sum_maps})"
    sort_keys = f"transform(map_entries({scores}), entry -> struct(-entry.value, entry.key AS label))"
    joined_df = skew_join(
        partitioned_df.join(evidence_df, "id", "left"), priors_df, ["fold"], "left"
    )
    prediction = f"array_min({sort_keys}).label AS predicted"
    return materialize(joined_df.selectExpr("id", "labels", prediction))


def compute_hit_rates(predictions_df: DataFrame) -> dict[str, float | None]:
    """Compute hit rates on labelled rows for the model and a most-frequent-label baseline."""
    labelled_df = predictions_df.filter("size(labels) > 0")
    label_counts_df = (
        labelled_df.selectExpr("explode(labels) AS label").groupBy("label").count()
    )
    max_label_count = label_counts_df.agg(F.max("count")).scalar()
    metrics_df = labelled_df.agg(
        expr("count(*) AS n_labelled"),
        expr(
            "try_divide(count_if(array_contains(labels, predicted)), count(*)) AS hit_rate"
        ),
        try_divide(max_label_count, count("*")).alias("commonest_label_rate"),
    )
    return metrics_df.first().asDict()


def _train(occurrences_df: DataFrame) -> DataFrame:
    """Build a map from label to log `evidence` per fold and feature, using the other folds.

    Evidence is stored as integers scaled by 1e6, so sums do not depend on the order of addition.
    """
    out_of_fold_counts = ", ".join(
        f"count_if(fold != {fold})" for fold in range(N_FOLDS)
    )
    counts_df = (
        occurrences_df.selectExpr("fold", "feature", "explode(labels) AS label")
        .groupBy("feature", "label")
        .agg(expr(f"array({out_of_fold_counts}) AS counts"))
        .selectExpr("feature", "label", "posexplode(counts) AS (fold, n)")
        .filter("n > 0")
    )
    prior = col("n") / F.sum("n").over(Window.partitionBy("fold"))
    priors_df = counts_df.filter("feature = ''").select(
        "fold", "label", prior.alias("prior")
    )
    evidence = (
        f"bigint(1e6 * IF(feature = '', ln(prior), log1p(n / ({SMOOTHING} * prior))))"
    )
    return (
        skew_join(counts_df, priors_df, ["fold", "label"])
        .groupBy("fold", "feature")
        .agg(
            expr(
                f"map_from_entries(collect_list(struct(label, {evidence}))) AS evidence"
            )
        )
    )
