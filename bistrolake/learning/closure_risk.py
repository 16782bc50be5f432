"""Predict the probability that a restaurant is closed by the next quarterly refresh."""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, expr, lag, lead, lit, struct

from bistrolake.learning.folds import assign_fold
from bistrolake.operators.curation import keep_operating
from bistrolake.operators.history import latest_per_quarter, listing_quarter_window
from bistrolake.primitives.parallel import run_concurrently
from bistrolake.sources.scratch import materialize

N_FOLDS = 3

# The source reports a rating of 0 for listings without reviews.
_IS_RATED = "coalesce(rating > 0 AND rating <= 5, false)"
_LOG_REVIEWS = "log1p(greatest(review_count, 0))"
_FEATURES = (
    f"IF({_IS_RATED}, rating - 4, 0D)",
    f"IF({_IS_RATED}, 0D, 1D)",
    _LOG_REVIEWS,
    f"coalesce(tanh({_LOG_REVIEWS} - log1p(earlier_review_count)), 0D)",
    "IF(has_been_closed, 1D, 0D)",
)


def closure_risk(raw_df: DataFrame) -> DataFrame:
    """Predict `risk` per operating listing and quarter, with the `closed_next` label where known.

    Each fold of listings is scored by a logistic regression trained on the other folds.
    """
    examples_df = materialize(_build_examples(raw_df))
    labelled_df = examples_df.filter("closed_next IS NOT NULL")
    counts = labelled_df.groupBy("fold", "closed_next").count().collect()

    def score_fold(fold: int) -> DataFrame:
        test_df = examples_df.filter(f"fold = {fold}")
        n_open, n_closed = (
            sum(
                row["count"]
                for row in counts
                if row.fold != fold and row.closed_next == label
            )
            for label in (False, True)
        )
        if not (n_open and n_closed):
            return test_df.withColumn(
                "risk", lit((n_closed + 1) / (n_open + n_closed + 2))
            )
        train_df = labelled_df.filter(f"fold != {fold}").selectExpr(
            "*", "double(closed_next) AS label"
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
        return model.transform(test_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )

    columns = ("id", "quarter_start", "closed_next", "risk")
    scored_dfs = run_concurrently(
        raw_df.sparkSession, *(partial(score_fold, i) for i in range(N_FOLDS))
    )
    return materialize(
        reduce(DataFrame.unionByName, (df.select(*columns) for df in scored_dfs))
    )


def evaluate_closure_risk(df: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and calibration metrics on the labelled rows of `closure_risk` output."""
    labelled_df = df.selectExpr("risk", "double(closed_next) AS label").filter(
        "label IS NOT NULL"
    )
    metrics = labelled_df.selectExpr(
        "count(*) AS n_labelled", "avg(label) AS closed_share", "avg(risk) AS mean_risk"
    ).first()
    has_both_labels = metrics.closed_share not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return {
        **metrics.asDict(),
        "auc": evaluator.evaluate(labelled_df) if has_both_labels else None,
    }


def _build_examples(raw_df: DataFrame) -> DataFrame:
    """Build features from a listing's history to date and the label from its next quarter."""
    window = listing_quarter_window()
    window_columns = {
        "earlier_review_count": lag("review_count").over(window),
        "has_been_closed": bool_or("is_closed").over(window),
        "next": lead(struct("quarter_start", "is_closed")).over(window),
    }
    is_consecutive_quarter = "next.quarter_start = add_months(quarter_start, 3)"
    return keep_operating(
        latest_per_quarter(raw_df).withColumns(window_columns)
    ).select(
        "id",
        "quarter_start",
        expr(f"IF({is_consecutive_quarter}, next.is_closed, NULL) AS closed_next"),
        assign_fold(N_FOLDS).alias("fold"),
        array_to_vector(array(*map(expr, _FEATURES))).alias("features"),
    )
