"""Compute incremental changes to the marts and detect inconsistencies between them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bistrolake.operators.curation import SNAPSHOT_ORDER, build_hours, newest_snapshots
from bistrolake.sources.schemas import OPENING_HOURS
from bistrolake.sources.scratch import materialize_as_table

_SNAPSHOT_ORDER_KEY = f"struct({', '.join(SNAPSHOT_ORDER)})"


def filter_stale_snapshots(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Drop incoming snapshots superseded by a newer stored row. Expects one snapshot per listing.

    Compares against the history because closed listings have no row in the marts. Only rows from
    the earliest incoming timestamp onward can be newer, so the history is scanned once, for the
    ids and ordering columns of those rows.
    """
    all_have_timestamps = "count(ingestion_timestamp) = count(*)"
    (earliest_micros,) = incoming.selectExpr(
        f"IF({all_have_timestamps}, unix_micros(min(ingestion_timestamp)), NULL)"
    ).first()
    if earliest_micros is not None:
        history = history.filter(
            f"ingestion_timestamp >= timestamp_micros({earliest_micros})"
        )
    recent_history = materialize_as_table(history.select("id", *SNAPSHOT_ORDER))
    latest_stored = newest_snapshots(recent_history).selectExpr(
        "id", f"{_SNAPSHOT_ORDER_KEY} AS stored"
    )
    stale_ids = (
        incoming.join(latest_stored, "id")
        .filter(f"stored > {_SNAPSHOT_ORDER_KEY}")
        .select("id")
    )
    # A table has size statistics, so a small set of stale ids can be broadcast to avoid a shuffle.
    return incoming.join(materialize_as_table(stale_ids), "id", "left_anti")


def classify_merge_actions(
    incoming: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the merge action and post-merge values for each incoming `(id, is_newest)` row."""
    values = "struct(city, name, rating, popularity_score, ingestion_timestamp)"
    action = """
        CASE WHEN was_listed IS NULL AND now IS NOT NULL THEN 'insert'
             WHEN was_listed AND now IS NULL THEN 'delete'
             WHEN was_listed AND is_newest THEN 'update'
             ELSE 'ignore'
        END AS action
    """
    return (
        incoming.select("id", "is_newest")
        .join(before.selectExpr("id", "true AS was_listed").distinct(), "id", "left")
        .join(after.groupBy("id").agg(expr(f"min({values}) AS now")), "id", "left")
        .selectExpr(
            "id",
            action,
            "now.name",
            "now.city",
            "now.rating",
            "now.popularity_score",
            "now.ingestion_timestamp",
        )
    )


def diff_opening_hours(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count added and removed periods per changed restaurant, comparing periods as multisets."""
    combined = before.selectExpr("*", "false AS is_after").union(
        after.selectExpr("*", "true")
    )
    return (
        combined.groupBy(*OPENING_HOURS)
        .agg(expr("count_if(NOT is_after) AS old"), expr("count_if(is_after) AS new"))
        .groupBy("restaurant_id")
        .agg(
            expr("sum(old) AS n_before"),
            expr("sum(new) AS n_after"),
            expr("sum(greatest(new - old, 0)) AS n_added"),
            expr("sum(greatest(old - new, 0)) AS n_removed"),
        )
        .filter("n_added + n_removed > 0")
    )


def summarize_listing_rows(
    raw: DataFrame, dimension: DataFrame, hours: DataFrame
) -> DataFrame:
    """Return each listing's dimension values and row counts in the raw table and both marts."""
    values = "min(struct(city, name, popularity_score, ingestion_timestamp)) AS now"
    period_counts = hours.groupBy(expr("restaurant_id AS id")).agg(
        expr("count(*) AS n_periods")
    )
    return (
        raw.groupBy("id")
        .agg(expr("count(*) AS n_snapshots"), expr("count(response_id) AS n_landed"))
        .join(
            dimension.groupBy("id").agg(expr("count(*) AS n"), expr(values)),
            "id",
            "left",
        )
        .join(period_counts, "id", "left")
        .selectExpr(
            "id",
            "n_snapshots",
            "n_landed",
            "coalesce(n, 0) AS n_dimension",
            "coalesce(n_periods, 0) AS n_periods",
            "now.name",
            "now.city",
            "now.popularity_score",
            "now.ingestion_timestamp",
        )
    )


def find_orphaned_hours(dimension: DataFrame, hours: DataFrame) -> DataFrame:
    """Find restaurants that have hours rows but no dimension row."""
    row_counts = _count_rows(hours, "orphan_hours")
    return row_counts.join(
        dimension.selectExpr("id AS restaurant_id"), "restaurant_id", "left_anti"
    )


def find_hours_mismatches(dimension: DataFrame, hours: DataFrame) -> DataFrame:
    """Return `find_orphaned_hours` plus restaurants that list opening periods but lack hours rows."""
    ids_with_hours = hours.selectExpr("restaurant_id AS id").distinct()
    without_hours = dimension.join(ids_with_hours, "id", "left_anti")
    missing = _count_rows(build_hours(without_hours), "missing_hours")
    return find_orphaned_hours(dimension, hours).unionByName(missing)


def _count_rows(hours: DataFrame, problem: str) -> DataFrame:
    counts = hours.groupBy("restaurant_id").count()
    return counts.selectExpr(
        "restaurant_id", f"'{problem}' AS problem", "count AS n_rows"
    )
