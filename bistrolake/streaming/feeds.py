"""Streaming feeds for data stewards: unknown cities, closure changes and locate demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from bistrolake.functions.dates import utc_date
from bistrolake.functions.text import clean_city
from bistrolake.operators import cities, curation, history
from bistrolake.plans import stages
from bistrolake.plans.inputs import Inputs
from bistrolake.primitives.joins import skew_join
from bistrolake.sources.readers import stream_input
from bistrolake.sources.scratch import materialize
from bistrolake.sources.warehouse import Warehouse
from bistrolake.streaming.runner import (
    ID_BUCKETS,
    deduplicate_stream,
    read_or_empty,
    run_stream,
)

_REVIEW_QUEUE_FIELDS = {
    "city": "string",
    "n_snapshots": "bigint",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
}
_CLOSURE_FEED_FIELDS = {
    "id": "string",
    "changed_at": "timestamp",
    "previous_at": "timestamp",
    "transition": "string",
}
_DAILY_DEMAND_FIELDS = {
    "request_date": "date",
    "found": "boolean",
    "city": "string",
    "n_requests": "bigint",
    "n_listings": "bigint",
}


def stream_unknown_cities(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Queue each unknown city for review as soon as it appears in a snapshot.

    The stream aggregates by cleaned city, so lookup joins see one row per city, not per snapshot.
    """
    warehouse = Warehouse.open(spark, target)
    aliases, known_cities = stages.resolve_lookups(warehouse, Inputs(spark, data_dir))
    aliases = curation.deduplicate_aliases(aliases.filter("canonical_city IS NOT NULL"))
    snapshots = stream_input(spark, data_dir, "raw_listings").filter("city IS NOT NULL")
    city_counts = (
        deduplicate_stream(
            snapshots.select("ingest_seq", "city", "ingestion_timestamp"), "ingest_seq"
        )
        .groupBy(clean_city(col("city")).alias("city"))
        .agg(
            expr("count(*) AS n_snapshots"),
            expr("min(ingestion_timestamp) AS first_seen"),
            expr("max(ingestion_timestamp) AS last_seen"),
        )
    )
    spellings = warehouse.keyed_table(
        "unknown_spellings",
        {"spelling": "string", **_REVIEW_QUEUE_FIELDS},
        ["spelling"],
    )
    review_queue = warehouse.keyed_table(
        "unknown_cities", _REVIEW_QUEUE_FIELDS, ["city"]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        canonicalized = curation.canonicalize(
            batch_df.selectExpr("*", "city AS spelling"), aliases
        )
        unknown = cities.filter_unknown_cities(canonicalized, known_cities)
        spellings.upsert(unknown)
        affected = spellings.read().join(unknown, "city", "left_semi")
        entries = affected.groupBy("city").agg(
            expr("sum(n_snapshots) AS n_snapshots"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
        review_queue.upsert(entries)

    run_stream(warehouse, "unknown_cities", city_counts, process_batch)
    return read_or_empty(review_queue)


def stream_closure_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a feed of closures and reopenings, correcting it for late-arriving snapshots.

    A late row can fall anywhere in a listing's history, so the history is stored in a table; in the
    state store, a promoted listing (a hot key) would be one very large value. Each batch reads only
    its listings' buckets and recomputes each listing from its earliest new snapshot onward.
    """
    warehouse = Warehouse.open(spark, target)
    feed = warehouse.keyed_table(
        "closure_changes", _CLOSURE_FEED_FIELDS, ["id", "changed_at"]
    )
    flags = history.closure_flags(stream_input(spark, data_dir, "raw_listings"))
    keys = ["id", "ingest_seq"]
    flag_history = warehouse.keyed_table(
        "closure_flags", dict(flags.dtypes), keys, ID_BUCKETS
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        flag_history.upsert(batch_df.distinct())
        stored_flags = flag_history.read(near=batch_df)
        to_reprocess = history.slice_by_time(
            history.flags_to_reprocess(stored_flags, batch_df)
        )
        affected = to_reprocess.filter("is_affected")
        affected_keys = affected.withColumnRenamed("ingestion_timestamp", "changed_at")
        feed.upsert(history.closure_changes(to_reprocess), remove=affected_keys)

    run_stream(warehouse, "closure_changes", flags, process_batch)
    return read_or_empty(feed)


def stream_locate_demand(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally count locate requests and distinct requested listings per day and city.

    The stream pre-aggregates by day and listing, which keeps the distinct count exact and reduces
    a hot listing to one row per day. Each batch then recomputes totals only for the affected days.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    raw, (aliases, _) = stages.load_history(warehouse, inputs), stages.resolve_lookups(
        warehouse, inputs
    )
    restaurants = curation.dimension_from_raw(
        raw, curation.deduplicate_aliases(aliases)
    )
    city_lookup = materialize(
        restaurants.selectExpr("id AS listing_id", "true AS listed", "city")
    )
    counts = (
        deduplicate_stream(
            stream_input(spark, data_dir, "locate_requests"), "request_id"
        )
        .groupBy(utc_date(col("requested_at")).alias("request_date"), "listing_id")
        .count()
    )
    listing_demand = warehouse.keyed_table(
        "listing_demand",
        {**dict(counts.dtypes), "found": "boolean", "city": "string"},
        ["request_date", "listing_id"],
    )
    daily_demand = warehouse.keyed_table(
        "daily_demand", _DAILY_DEMAND_FIELDS, ["request_date"]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        enriched = batch_df.join(city_lookup, "listing_id", "left")
        listing_demand.upsert(enriched.selectExpr("*", "listed IS NOT NULL AS found"))
        min_date, max_date = batch_df.selectExpr(
            "min(request_date)", "max(request_date)"
        ).first()
        in_range = listing_demand.read().filter(
            col("request_date").between(min_date, max_date)
        )
        affected_dates = batch_df.select("request_date").distinct()
        totals = (
            skew_join(in_range, affected_dates, ["request_date"], "left_semi")
            .groupBy("request_date", "found", "city")
            .agg(
                expr("sum(count) AS n_requests"),
                expr("count(listing_id) AS n_listings"),
            )
        )
        daily_demand.upsert(totals)

    run_stream(warehouse, "daily_demand", counts, process_batch)
    return read_or_empty(daily_demand)
