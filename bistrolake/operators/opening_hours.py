"""Query, aggregate and validate restaurant opening hours.

All functions expect one row per listing. Per-listing aggregations and windows are keyed by `id`,
so they reuse the input partitioning and avoid shuffling the exploded periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from bistrolake.functions.dates import HOURS_PER_WEEK, MINUTES_PER_WEEK
from bistrolake.functions.hours import (
    covers_moment,
    is_usable,
    open_full_hours,
    week_span,
    week_spans,
)
from bistrolake.operators.curation import explode_periods


def find_open_at_times(
    listings: DataFrame, day: int, times: Sequence[int]
) -> DataFrame:
    """Find listings open at each of `times` on `day`, with and without overnight carryover."""
    covers_args = col("period"), lit(day), col("at_time")
    return (
        _explode_valid_periods(listings)
        .withColumn("at_time", explode(array(*map(lit, times))))
        .groupBy("id", "at_time")
        .agg(
            bool_or(covers_moment(*covers_args)).alias("is_open"),
            bool_or(covers_moment(*covers_args, carry_overnight=True)).alias(
                "is_open_carried"
            ),
        )
        .filter("is_open OR is_open_carried")
    )


def build_weekly_heatmap(restaurants: DataFrame) -> DataFrame:
    """Compute the count and share of open restaurants per city and hour of the week."""
    # Append a sentinel hour to every restaurant; its count gives the total for the city.
    hours = array_append(
        open_full_hours(week_spans(col("business_hours"))), HOURS_PER_WEEK
    )
    n_open = "coalesce(try_element_at(counts, hour), 0)"
    return (
        restaurants.filter("city IS NOT NULL")
        .select("city", explode(hours).alias("hour"))
        .groupBy("city", "hour")
        .count()
        .groupBy("city")
        .agg(expr("map_from_entries(collect_list(struct(hour, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS hour")
        .selectExpr(
            "city",
            "CAST(hour DIV 24 AS int) AS day_of_week",
            "hour % 24 AS hour_of_day",
            f"{n_open} AS n_open",
            f"{n_open} / counts[{HOURS_PER_WEEK}] AS open_share",
        )
    )


def weekly_minutes(listings: DataFrame) -> DataFrame:
    """Compute each listing's weekly open minutes, interval count and longest interval.

    Overlapping and adjacent periods are merged, wrapping around the end of the week.
    """
    week_end = MINUTES_PER_WEEK
    this_week = f"struct(span.opens AS opens, least(span.closes, {week_end}) AS closes)"
    next_week = f"struct(0 AS opens, span.closes - {week_end} AS closes)"
    window = Window.partitionBy("id").orderBy("opens")
    max_previous_close = F.max("closes").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_intervals = (
        _explode_valid_periods(listings)
        .select("id", week_span(col("period")).alias("span"))
        .selectExpr("id", f"inline(array({this_week}, {next_week}))")
        .filter("opens < closes")
        .withColumn("after_gap", col("opens") > max_previous_close)
        .withColumn("stretch", count_if("after_gap").over(window))
        .groupBy("id", "stretch")
        .agg(expr("min(opens) AS opens"), expr("max(closes) AS closes"))
    )
    return (
        merged_intervals.groupBy("id")
        .agg(
            expr("sum(closes - opens) AS total"),
            expr("count(*) AS n"),
            expr("max(closes - opens) AS longest"),
            expr(f"count_if(opens = 0 OR closes = {week_end}) = 2 AS ends_meet"),
            expr(
                f"sum(IF(opens = 0 OR closes = {week_end}, closes - opens, 0)) AS at_the_ends"
            ),
        )
        .selectExpr(
            "id",
            "int(total) AS open_minutes",
            "int(IF(ends_meet, n - 1, n)) AS n_stretches",
            "int(IF(ends_meet, greatest(longest, at_the_ends), longest)) AS longest_minutes",
        )
    )


def audit_hours(listings: DataFrame) -> DataFrame:
    """Find listings with malformed, duplicate or overlapping periods, or wrong overnight flags."""
    period = col("period")
    is_overnight = expr("coalesce(period.is_overnight, false) AS is_overnight")
    parsed_period = when(
        is_usable(period), struct(week_span(period).alias("span"), is_overnight)
    )
    # A period with a correct `is_overnight` flag lasts at least a minute and at most a day.
    has_valid_duration = (
        "readable.span.closes - readable.span.opens BETWEEN 1 AND 24 * 60"
    )
    valid_spans = f"collect_list(IF({has_valid_duration}, readable.span, NULL))"
    return (
        explode_periods(listings)
        .groupBy("id", parsed_period.alias("readable"))
        .count()
        .groupBy("id")
        .agg(
            expr("sum(count) AS n_periods"),
            expr("sum(IF(readable IS NULL, count, 0)) AS n_unreadable"),
            expr("sum(IF(readable IS NULL, 0, count - 1)) AS n_repeated"),
            expr(f"count_if(NOT ({has_valid_duration})) AS n_misflagged"),
            _count_overlaps(valid_spans).alias("n_overlaps"),
        )
        .filter("n_unreadable + n_repeated + n_misflagged + n_overlaps > 0")
    )


def _explode_valid_periods(listings: DataFrame) -> DataFrame:
    return explode_periods(listings).filter(is_usable(col("period")))


def _count_overlaps(spans: str) -> Column:
    """Count overlapping pairs in an array of spans using a sweep line over open and close events.

    Each open event adds the number of spans already active. The sweep starts on Monday with the
    spans that wrap around from Sunday active. On ties, close events are processed first.
    """
    week_end = MINUTES_PER_WEEK
    events = f"""
        sort_array(flatten(transform({spans}, span -> array(
            struct(span.opens AS minute, 1 AS step),
            struct(span.closes - IF(span.closes > {week_end}, {week_end}, 0) AS minute, -1 AS step)
        ))))
    """
    return expr(f"""
        aggregate(
            {events},
            struct(size(filter({spans}, span -> span.closes > {week_end})) AS n_open, 0L AS pairs),
            (so_far, event) -> struct(
                so_far.n_open + event.step AS n_open,
                so_far.pairs + IF(event.step = 1, so_far.n_open, 0) AS pairs)
        ).pairs
    """)
