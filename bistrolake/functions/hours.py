"""Parse opening hours JSON into periods and convert periods to minute-of-week spans.

A *period* has a weekday, start and end times in seconds since midnight and an overnight flag. A
*span* represents the same period as `opens` and `closes` in minutes since Monday 00:00. If it runs
from Sunday into Monday, `closes` extends past the end of the week instead of wrapping around.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    ceil,
    coalesce,
    flatten,
    floor,
    get,
    isnotnull,
    lit,
    nullif,
    schema_of_variant,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from bistrolake.functions.dates import HOURS_PER_WEEK, MINUTES_PER_DAY, MINUTES_PER_WEEK
from bistrolake.functions.json_text import parse_json

# Weekday names, indexed from Monday = 0.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_ENTRY_FIELDS = ("day", "start", "end", "is_overnight")
_BLOCKS_SCHEMA_TEMPLATE = (
    "array<struct<open:array<struct<day:{0},start:{0},end:{0},is_overnight:{0}>>>>"
)


def hour_blocks(business_hours: Column) -> Column:
    """Parse hours JSON into blocks, each with an `open` array; null if it is not a JSON array.

    The source sometimes quotes days and flags, so every field is read as a string.
    """
    return parse_json(
        business_hours, _BLOCKS_SCHEMA_TEMPLATE.format("string"), _variant_to_blocks
    )


def _variant_to_blocks(variant: Column) -> Column:
    """Convert a variant to hour blocks with string fields.

    Decimals become null because a variant renders `3.0` as `3`, which would parse as an integer.
    """

    def cast_to_string(value: Column) -> Column:
        return when(
            ~schema_of_variant(value).startswith("DECIMAL"), value.try_cast("string")
        )

    def cast_entry_fields(entry: Column) -> Column:
        fields = (cast_to_string(entry[name]).alias(name) for name in _ENTRY_FIELDS)
        return when(entry.isNotNull(), struct(*fields))

    return transform(
        variant.try_cast(_BLOCKS_SCHEMA_TEMPLATE.format("variant")),
        lambda block: block.withField(
            "open", transform(block["open"], cast_entry_fields)
        ),
    )


def parse_hhmm(text: Column) -> Column:
    """Parse `HHMM` to seconds since midnight; null unless it is a valid time from 0000 to 2359."""
    hhmm = text.try_cast("int")
    seconds = (hhmm / 100).cast("int") * 3600 + hhmm % 100 * 60
    return when(text.rlike(r"^([01][0-9]|2[0-3])[0-5][0-9]\z"), seconds)


def day_name(day_of_week: Column) -> Column:
    """Return the weekday name for 0 (`Monday`) to 6 (`Sunday`), else null."""
    names = array(*map(lit, DAY_NAMES))
    return get(names, day_of_week.try_cast("int"))


def day_number(name: Column) -> Column:
    """Return 0 (`Monday`) to 6 (`Sunday`) for an exact weekday name match, else null."""
    position = array_position(array(*map(lit, DAY_NAMES)), name)
    return nullif(position, lit(0)) - 1


def period_fields(entry: Column) -> Column:
    """Parse an element of an `open` array into a period. Unparseable fields become null."""
    day, flag = entry["day"], entry["is_overnight"]
    return struct(
        when(day.rlike(r"^-?[0-9]+\z"), day.try_cast("bigint")).alias("day_of_week"),
        parse_hhmm(entry["start"]).alias("start_time"),
        parse_hhmm(entry["end"]).alias("end_time"),
        when(flag.rlike(r"(?i)^(true|false)\z"), flag.try_cast("boolean")).alias(
            "is_overnight"
        ),
    )


def is_usable(period: Column) -> Column:
    """Check whether a period has start and end times and a valid weekday. Never returns null."""
    has_times = isnotnull(period["start_time"] + period["end_time"])
    return coalesce(has_times & period["day_of_week"].between(0, 6), lit(False))


def usable_periods(business_hours: Column) -> Column:
    """Parse hours JSON into an array of valid periods. Never returns null."""
    entries = flatten(array_compact(hour_blocks(business_hours)["open"]))
    return coalesce(F.filter(transform(entries, period_fields), is_usable), array())


def period_covers(
    start: Column, end: Column, is_overnight: Column, at_time: Column
) -> Column:
    """Check whether a time of day is in a period (inclusive). Null `is_overnight` means false."""
    has_opened = at_time >= start
    not_closed = at_time <= end
    return when(is_overnight, has_opened | not_closed).otherwise(
        has_opened & not_closed
    )


def covers_moment(
    period: Column, day: Column, at_time: Column, carry_overnight: bool = False
) -> Column:
    """Check whether a valid period covers the given weekday and time.

    By default, the hours after midnight in an overnight period count towards the day it is listed
    on, matching the search page. With `carry_overnight` they count towards the following day.
    """
    if carry_overnight:
        return span_covers(week_span(period), day * MINUTES_PER_DAY + at_time / 60)
    time_fields = period["start_time"], period["end_time"], period["is_overnight"]
    return (period["day_of_week"] == day) & period_covers(*time_fields, at_time)


def week_span(period: Column) -> Column:
    """Convert a valid period to a span. The span is empty if `closes` precedes `opens`."""
    day_start = period["day_of_week"] * MINUTES_PER_DAY
    overnight_offset = when(period["is_overnight"], MINUTES_PER_DAY).otherwise(0)
    return struct(
        (day_start + period["start_time"] / 60).cast("int").alias("opens"),
        (day_start + overnight_offset + period["end_time"] / 60)
        .cast("int")
        .alias("closes"),
    )


def week_spans(business_hours: Column) -> Column:
    """Parse hours JSON into one span per valid period."""
    return transform(usable_periods(business_hours), week_span)


def span_covers(span: Column, minute: Column) -> Column:
    """Check whether a minute of the week is in a span (inclusive)."""
    closes = span["closes"]
    return minute.between(span["opens"], closes) | (minute + MINUTES_PER_WEEK <= closes)


def open_full_hours(spans: Column) -> Column:
    """Return the sorted, distinct hours of the week (0 to 167) whose start falls in any span."""

    def expand_to_hours(span: Column) -> Column:
        first = ceil(span["opens"] / 60)
        last = floor(span["closes"] / 60)
        return when(first <= last, sequence(first, last)).otherwise(array())

    hours = flatten(transform(spans, expand_to_hours))
    hours_of_week = transform(hours, lambda hour: (hour % HOURS_PER_WEEK).cast("int"))
    return sort_array(array_distinct(hours_of_week))
