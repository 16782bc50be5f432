"""Derive quarterly snapshots, versions, closures and point-in-time state from the raw history."""

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    last,
    lead,
    struct,
)

from bistrolake.functions.dates import utc_date, utc_quarter
from bistrolake.functions.listing import popularity_score
from bistrolake.functions.text import clean_city
from bistrolake.operators.curation import (
    SNAPSHOT_ORDER,
    dimension_from_latest,
    keep_operating,
)
from bistrolake.operators.search import average_scores
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.ordered import (
    range_partition_sorted,
    with_previous_value,
    with_exclusive_prefix_sum,
)
from bistrolake.primitives.parallel import get_partition_count_for_rows
from bistrolake.primitives.ranking import latest_per_key, top_k_per_group

# A change in any of these columns starts a new version of a listing.
VERSIONED_COLUMNS = ("name", "rating", "price", "is_closed", "address1", "city")


def latest_snapshot_agg(*columns: str) -> Column:
    """Aggregate snapshots into a `newest` struct holding `columns` from the latest snapshot."""
    order_by = ", ".join(SNAPSHOT_ORDER)
    return F.expr(f"max_by(struct({', '.join(columns)}), struct({order_by})) AS newest")


def with_quarter(raw: DataFrame) -> DataFrame:
    """Add the `quarter_start` of each snapshot; null if it has no timestamp."""
    return raw.withColumn("quarter_start", utc_quarter(col("ingestion_timestamp")))


def latest_per_quarter(raw: DataFrame) -> DataFrame:
    """Return the latest snapshot per listing and quarter.

    However often a listing was fetched, its window partition has at most one row per quarter.
    """
    return latest_per_key(
        with_quarter(_drop_null_timestamps(raw)),
        ["id", "quarter_start"],
        SNAPSHOT_ORDER,
    )


def listing_quarter_window() -> WindowSpec:
    """Return a window over each listing's `latest_per_quarter` rows, oldest first."""
    return Window.partitionBy("id").orderBy("quarter_start")


def slice_by_time(snapshots: DataFrame, n_slices: int | None = None) -> DataFrame:
    """Range-partition and sort snapshots by id and time, spreading hot keys across tasks."""
    return range_partition_sorted(snapshots, ["id", "ingestion_timestamp"], n_slices)


def compact_history(raw: DataFrame) -> DataFrame:
    """Keep the latest snapshot per listing and quarter, with the original row count in `n_rows`.

    Unlike `latest_per_quarter`, this keeps rows without a timestamp under a null quarter.
    """
    return (
        with_quarter(raw)
        .groupBy("id", "quarter_start")
        .agg(latest_snapshot_agg(*raw.columns), F.expr("count(*) AS n_rows"))
        .select("newest.*", "n_rows", "quarter_start")
    )


def listing_versions(raw: DataFrame) -> DataFrame:
    """Collapse consecutive unchanged snapshots into SCD Type 2 rows with validity intervals."""
    tracked_values = struct(*VERSIONED_COLUMNS).alias("values")
    snapshots = _deduplicate_by_timestamp(raw).select(
        "id", "ingestion_timestamp", tracked_values
    )
    # Snapshots compress so well that partitions sized by bytes would have too many rows to sort.
    n_partitions = get_partition_count_for_rows(raw.sparkSession, raw.count())
    timeline = slice_by_time(snapshots, n_partitions).repartition(
        n_partitions, "id", "_slice"
    )
    is_start = F.expr("CAST(NOT values <=> previous AS int) AS is_start")
    flagged = with_previous_value(timeline, "previous", col("values"), ["id"]).select(
        "*", is_start
    )
    numbered = with_exclusive_prefix_sum(
        flagged.drop("previous"), "n_ended", col("is_start"), ["id"]
    )
    # A snapshot that starts a version also ends the previous one, so emit it for both.
    version_numbers = "sequence(greatest(n_ended, 1), n_ended + is_start)"
    belongs_to_version = "version_no = n_ended + is_start"
    return (
        numbered.selectExpr("*", f"explode({version_numbers}) AS version_no")
        .groupBy("id", "version_no")
        .agg(
            F.expr("min(struct(ingestion_timestamp, values)) AS first"),
            F.expr(
                f"min(IF({belongs_to_version}, NULL, ingestion_timestamp)) AS valid_to"
            ),
            F.expr(f"count_if({belongs_to_version}) AS n_snapshots"),
        )
        .selectExpr(
            "id",
            "version_no",
            "first.ingestion_timestamp AS valid_from",
            "valid_to",
            "n_snapshots",
            "first.values.*",
        )
    )


def listing_at_request_time(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """As-of join each request to the listing snapshot that was current at request time."""
    snapshot_struct = "struct(ingestion_timestamp AS snapshot_at, rating, review_count, price, is_closed)"
    snapshots = _deduplicate_by_timestamp(raw).selectExpr(
        "id", "ingestion_timestamp AS moment", f"{snapshot_struct} AS snapshot"
    )
    request_events = requests.distinct().selectExpr(
        "coalesce(listing_id, '') AS id",
        "requested_at AS moment",
        "request_id",
        "listing_id",
    )
    # Snapshots have a null request id, so they sort before requests with the same timestamp.
    order_by = ["id", "moment", asc_nulls_first("request_id")]
    events = range_partition_sorted(
        snapshots.unionByName(request_events, allowMissingColumns=True), order_by
    )
    return (
        with_previous_value(events, "current", col("snapshot"), ["id"])
        .filter("request_id IS NOT NULL")
        .withColumn("current", F.expr("IF(listing_id IS NULL, NULL, current)"))
        .selectExpr("request_id", "listing_id", "moment AS requested_at", "current.*")
    )


def closure_flags(raw: DataFrame) -> DataFrame:
    """Return the non-null `is_closed` flags of snapshots that have a timestamp."""
    return (
        _drop_null_timestamps(raw)
        .filter("is_closed IS NOT NULL")
        .select("id", *SNAPSHOT_ORDER, "is_closed")
    )


def flags_to_reprocess(flags: DataFrame, new_flags: DataFrame) -> DataFrame:
    """Select the flags to reprocess after storing `new_flags`, one per listing and timestamp.

    Returns each listing's flags from its earliest new flag onward, marked `is_affected`, plus the
    last preceding flag. Older history is reduced to that single row before the shuffle.
    """
    cutoffs = new_flags.groupBy("id").agg(F.expr("min(ingestion_timestamp) AS since"))
    keyed_flags = skew_join(flags, cutoffs, ["id"]).selectExpr(
        *flags.columns,
        "IF(ingestion_timestamp >= since, ingestion_timestamp, NULL) AS moment",
    )
    latest_flags = latest_per_key(keyed_flags, ["id", "moment"], SNAPSHOT_ORDER)
    return latest_flags.selectExpr(*flags.columns, "moment IS NOT NULL AS is_affected")


def closure_changes(flags: DataFrame) -> DataFrame:
    """Detect each listing's `closed` and `reopened` transitions.

    Expects one flag per listing and timestamp, partitioned and sorted by `slice_by_time`.
    """
    state = struct("ingestion_timestamp", "is_closed")
    return (
        with_previous_value(flags, "previous", state, ["id"])
        .filter("is_closed != previous.is_closed")
        .selectExpr(
            "id",
            "ingestion_timestamp AS changed_at",
            "previous.ingestion_timestamp AS previous_at",
            "IF(is_closed, 'closed', 'reopened') AS transition",
        )
    )


def openings_and_closures(raw: DataFrame) -> DataFrame:
    """Count seen, new, newly closed and reopened listings per quarter and cleaned city."""
    preceding_window = listing_quarter_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    count_exprs = {
        "n_seen": "count(*)",
        "n_new": "count_if(n_earlier = 0)",
        "n_closed": "count_if(is_closed AND NOT was_closed)",
        "n_reopened": "count_if(was_closed AND NOT is_closed)",
    }
    previous_state = {
        "n_earlier": count("*").over(preceding_window),
        "was_closed": last("is_closed", ignorenulls=True).over(preceding_window),
    }
    # Pre-aggregate by raw city name so that `clean_city` runs on only a few rows.
    return (
        latest_per_quarter(raw)
        .withColumns(previous_state)
        .groupBy("quarter_start", "city")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
        .groupBy("quarter_start", clean_city(col("city")).alias("city"))
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in count_exprs))
    )


def stale_listings(raw: DataFrame, max_days: int = 180) -> DataFrame:
    """Return operating listings last seen more than `max_days` before the latest load.

    Operating listings with no timestamped snapshot also count as stale.
    """
    latest_load_date = raw.agg(utc_date(F.max("ingestion_timestamp"))).scalar()
    listings = (
        with_quarter(raw)
        .groupBy("id")
        .agg(
            latest_snapshot_agg(
                "name", "ingestion_timestamp AS last_seen", "is_closed"
            ),
            F.expr("size(collect_set(quarter_start)) AS n_quarters_seen"),
        )
        .select("id", "newest.*", "n_quarters_seen")
    )
    days_unseen = datediff(latest_load_date, utc_date(col("last_seen"))).alias(
        "days_unseen"
    )
    return (
        keep_operating(listings)
        .select("id", "name", "last_seen", days_unseen, "n_quarters_seen")
        .filter(f"last_seen IS NULL OR days_unseen > {max_days}")
    )


def popularity_movers(raw: DataFrame, top_k: int = 100) -> DataFrame:
    """Return each quarter's `top_k` restaurants by quarter-over-quarter popularity gain."""
    score = popularity_score(col("rating"), col("review_count"))
    quarter_metrics = struct("quarter_start", "popularity_score", "review_count")
    gains = (
        latest_per_quarter(raw)
        .withColumn("popularity_score", score)
        .withColumn("before", lag(quarter_metrics).over(listing_quarter_window()))
        .transform(keep_operating)
        .filter("add_months(before.quarter_start, 3) = quarter_start")
        .withColumn(
            "score_gain", F.expr("round(popularity_score - before.popularity_score, 3)")
        )
        .filter("score_gain > 0")
    )
    return top_k_per_group(
        gains, ["quarter_start"], [desc("score_gain"), "id"], top_k
    ).selectExpr(
        "quarter_start",
        "place",
        "id",
        "name",
        "before.popularity_score AS previous_score",
        "popularity_score",
        "score_gain",
        "review_count - before.review_count AS new_reviews",
    )


def quarter_fingerprints(raw: DataFrame, aliases: DataFrame) -> dict[date, str]:
    """Return a fingerprint per loaded quarter that changes whenever its dimension may change.

    It combines hash sums of the aliases and of all snapshots up to the end of the quarter.
    """

    def sum_hashes(*columns: str) -> Column:
        return F.expr(f"coalesce(sum(decimal(0) + xxhash64({', '.join(columns)})), 0)")

    per_quarter = with_quarter(_drop_null_timestamps(raw)).groupBy("quarter_start")
    hashes = dict(sorted(per_quarter.agg(sum_hashes("id", *SNAPSHOT_ORDER)).collect()))
    (aliases_hash,) = aliases.select(
        sum_hashes("to_json(struct(raw_city, canonical_city))")
    ).first()
    running_totals = accumulate(map(int, hashes.values()))
    return {
        quarter: f"{aliases_hash}/{total}"
        for quarter, total in zip(hashes, running_totals, strict=True)
    }


def dimension_intervals(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return every quarter-end dimension row with the range of quarters in which it was valid."""
    replaced_in = lead("quarter_start").over(
        Window.partitionBy("id").orderBy("quarter_start")
    )
    validity = {"stamped_in": col("quarter_start"), "replaced_in": replaced_in}
    return dimension_from_latest(
        latest_per_quarter(raw).withColumns(validity), aliases, keep=list(validity)
    )


def dimension_as_of(intervals: DataFrame, quarter_start: date) -> DataFrame:
    """Reconstruct the dimension as of the end of a quarter from `dimension_intervals`."""
    quarter = f"DATE '{quarter_start.isoformat()}'"
    is_effective = (
        f"stamped_in <= {quarter} AND (replaced_in IS NULL OR replaced_in > {quarter})"
    )
    return intervals.filter(is_effective).drop("stamped_in", "replaced_in")


def city_metrics_by_quarter(dimensions: DataFrame) -> DataFrame:
    """Compute total and carried-forward restaurant counts and mean scores per quarter and city."""
    is_carried_forward = utc_date(col("ingestion_timestamp")) < col("quarter_start")
    return dimensions.groupBy("quarter_start", "city").agg(
        F.expr("count(*) AS n_restaurants"),
        count_if(is_carried_forward).alias("n_carried"),
        *average_scores(),
    )


def _drop_null_timestamps(raw: DataFrame) -> DataFrame:
    return raw.filter("ingestion_timestamp IS NOT NULL")


def _deduplicate_by_timestamp(raw: DataFrame) -> DataFrame:
    return latest_per_key(
        _drop_null_timestamps(raw), ["id", "ingestion_timestamp"], ["ingest_seq"]
    )
