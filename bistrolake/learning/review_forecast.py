"""Review count forecasting, evaluated on the latest quarter."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, first, lead, lit, struct

from bistrolake.operators.history import latest_per_quarter
from bistrolake.sources.scratch import materialize

# Counts are sometimes reset or merged, so quarterly growth rates are clipped to this magnitude.
_MAX_RATE = 0.5
# A listing's own trend gets half weight when reviews * quarters observed reaches this value.
_HALF_WEIGHT_COUNT = 100


def forecast_reviews(raw: DataFrame) -> DataFrame:
    """Return last, actual and forecast review counts for listings seen before the latest quarter.

    A weighted regression is trained on changes between earlier quarters. It models the quarterly
    growth rate as a blend of the global rate and the listing's own trend.
    """
    examples = materialize(_build_examples(raw))
    target = examples.selectExpr("coalesce(max(quarter), 0)").first()[0]
    training = examples.filter(f"next.quarter < {target}").selectExpr(
        "features",
        f"{_growth_rate_sql('next.count - count', 'next.quarter - quarter')} AS label",
        "sqrt(count + 1D) AS weight",
    )
    latest = examples.filter(
        f"quarter < {target} AND coalesce(next.quarter, {target}) = {target}"
    )
    mean_rate, stddev = training.selectExpr(
        "coalesce(avg(label), 0D)", "stddev(label)"
    ).first()
    if stddev:
        model = LinearRegression(
            weightCol="weight", regParam=1e-4, solver="normal"
        ).fit(training)
        predicted = model.transform(latest)
    else:
        predicted = latest.withColumn("prediction", lit(mean_rate))
    return predicted.selectExpr(
        "id",
        "count AS last_count",
        "next.count AS actual_count",
        f"greatest(0D, count + (count + 1D) * prediction * ({target} - quarter)) AS forecast",
    )


def evaluate_forecasts(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute the median absolute error of `forecast_reviews` and of a no-growth baseline."""
    errors = forecasts.selectExpr(
        "count(actual_count) AS n_tested",
        "percentile_approx(abs(forecast - actual_count), 0.5) AS median_error",
        "percentile_approx(abs(last_count - actual_count), 0.5) AS no_growth_median_error",
    )
    return errors.first().asDict()


def _build_examples(raw: DataFrame) -> DataFrame:
    """Return each observed listing `count` with its point-in-time `features` and `next` count."""
    counts = (
        latest_per_quarter(raw)
        .filter("review_count >= 0")
        .selectExpr(
            "id",
            "year(quarter_start) * 4 + quarter(quarter_start) AS quarter",
            "review_count AS count",
        )
    )
    window = Window.partitionBy("id").orderBy("quarter")
    observation = struct("quarter", "count")
    exposure = "double(count) * (quarter - first.quarter)"
    weight = f"{exposure} / ({exposure} + {_HALF_WEIGHT_COUNT})"
    trend = _growth_rate_sql(
        "count - first.count", "greatest(quarter - first.quarter, 1)"
    )
    return counts.withColumns(
        {
            "first": first(observation).over(window),
            "next": lead(observation).over(window),
        }
    ).withColumn(
        "features", array_to_vector(expr(f"array({weight}, {weight} * {trend})"))
    )


def _growth_rate_sql(delta: str, quarters: str) -> str:
    """Build SQL for the clipped quarterly review growth, relative to the current count."""
    return f"greatest(-{_MAX_RATE}D, least({_MAX_RATE}D, ({delta}) / ({quarters}) / (count + 1D)))"
