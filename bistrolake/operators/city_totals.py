"""Incremental per-city aggregates that support exact retraction of a restaurant.

Floating-point sums accumulate rounding error and cannot recover from infinity or NaN, so scores
are summed as decimals. The rare scores that cannot be cast to decimal are counted by value instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bistrolake.sources.schemas import Fields

_MEAN_COLUMNS = {"rating": "avg_rating", "popularity_score": "avg_popularity"}
_KEY_FIELDS = {
    "city": "string",
    **{f"wild_{score}": "double" for score in _MEAN_COLUMNS},
}
_MEASURE_FIELDS = {
    "n_restaurants": "bigint",
    **{f"n_{score}": "bigint" for score in _MEAN_COLUMNS},
    **{f"sum_{score}": "decimal(38, 15)" for score in _MEAN_COLUMNS},
}

TOTALS_FIELDS: Fields = _KEY_FIELDS | _MEASURE_FIELDS
METRICS_FIELDS: Fields = {
    "city": "string",
    "n_restaurants": "bigint",
    **dict.fromkeys(_MEAN_COLUMNS.values(), "double"),
}


def update_totals(
    totals: DataFrame, added: DataFrame, withdrawn: DataFrame
) -> DataFrame:
    """Apply added and withdrawn rows (`city`, `rating`, `popularity_score`) to the totals.

    A total whose count drops to zero is retained until the next update, so an update that changes
    anything never returns an empty result.
    """
    deltas = _to_deltas(added, 1).unionByName(_to_deltas(withdrawn, -1))
    combined = (
        totals.select(*TOTALS_FIELDS).filter("n_restaurants > 0").unionByName(deltas)
    )
    return combined.groupBy(*_KEY_FIELDS).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_FIELDS)
    )


def compute_city_metrics(totals: DataFrame) -> DataFrame:
    """Compute the restaurant count and mean scores for each city that has restaurants."""
    mean_exprs = (
        f"try_divide(sum(coalesce(wild_{score} * n_{score}, sum_{score})), sum(n_{score}))"
        f" AS {mean_col}"
        for score, mean_col in _MEAN_COLUMNS.items()
    )
    by_city = totals.filter("n_restaurants > 0").groupBy("city")
    return by_city.agg(
        expr("sum(n_restaurants) AS n_restaurants"), *map(expr, mean_exprs)
    )


def _to_deltas(restaurants: DataFrame, sign: int) -> DataFrame:
    columns = ["city", f"{sign}L AS n_restaurants"]
    for score in _MEAN_COLUMNS:
        decimal_sql = f"try_cast({sign} * {score} AS decimal(26, 15))"
        columns += [
            f"IF({decimal_sql} IS NULL, {score}, NULL) AS wild_{score}",
            f"IF({score} IS NULL, 0, {sign}) AS n_{score}",
            f"coalesce({decimal_sql}, 0) AS sum_{score}",
        ]
    return restaurants.selectExpr(*columns)
