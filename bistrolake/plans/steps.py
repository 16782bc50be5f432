"""Individual refresh and search steps, each runnable on its own against the full input.

These jobs publish nothing. Use them to trace an unexpected row to the rule that produced it, or
to preview a rule change on real data before a refresh applies it.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from bistrolake.functions import display, geo, hours, listing, text
from bistrolake.operators import (
    cells,
    curation,
    gates,
    maps,
    overlap,
    paging,
    payloads,
    search,
)
from bistrolake.plans.inputs import Inputs
from bistrolake.plans.search import (
    FEATURED_CATEGORIES,
    FEATURED_CITIES,
    FEATURED_DAY,
    FEATURED_TRANSACTIONS,
)
from bistrolake.primitives.joins import skew_join
from bistrolake.sources.schemas import LANDED_LISTINGS, LOADED_PAYLOAD, payload_fields


def subdivide_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each divisible anchor into four search circles."""
    return cells.subdivide_cells(
        cells.divisible_anchors(Inputs(spark, data_dir).anchors)
    )


def running_offset_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum offset that the collector could request in each cell."""
    return paging.replay_paging(Inputs(spark, data_dir).pages).select(
        *paging.CELL_KEYS, "cap_in_force"
    )


def trim_page_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses retained by the pagination rules."""
    replayed = paging.replay_paging(Inputs(spark, data_dir).pages)
    retained_pages = replayed.selectExpr(*paging.CELL_KEYS, "inline(kept_pages)")
    return retained_pages.select(
        *paging.CELL_KEYS, "page_offset", "response_id", "n_listings"
    )


def ingest_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and distinct listings fetched by each non-empty run."""
    replayed = paging.replay_paging(Inputs(spark, data_dir).pages, ["id"])
    return overlap.count_ingest_overlap(paging.explode_retained_listings(replayed))


def read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings in each served response; null if the body cannot be parsed."""
    responses = payloads.read_search_pages(
        Inputs(spark, data_dir).pages, payload_fields("id")
    )
    return responses.selectExpr(
        "response_id", "run_id", "array_size(listings) AS n_listings"
    )


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every served listing into a raw row, whether or not its run was accepted."""
    return _read_served_snapshots(spark, data_dir).select(*LANDED_LISTINGS)


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion timestamp assigned to each served listing."""
    return _read_served_snapshots(spark, data_dir).select(
        "response_id", "page_pos", "id", "ingestion_timestamp"
    )


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each JSON string that the nested fields serialize to."""
    json_values = _read_served_snapshots(spark, data_dir).unpivot(
        [], ["categories", "business_hours"], "field", "json"
    )
    return json_values.groupBy("field", "json").agg(expr("count(*) AS n_rows"))


def haversine_m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retained listing's distance from the centre of the cell that returned it."""
    inputs = Inputs(spark, data_dir)
    retained = paging.explode_retained_listings(
        paging.replay_paging(inputs.pages, ["id", "coordinates"])
    )
    coords = map(
        col, ("latitude", "longitude", "coordinates.latitude", "coordinates.longitude")
    )
    return skew_join(
        retained, cells.search_cells(inputs.anchors), ["anchor_id", "quadrant"]
    ).select(
        *paging.CELL_KEYS,
        "id",
        "radius_m",
        geo.haversine_m(*coords).alias("distance_m")
    )


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history with its declared schema."""
    return Inputs(spark, data_dir).raw


def combine_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw history with the rows that loading the response log would add."""
    inputs = Inputs(spark, data_dir)
    return payloads.union_batches(inputs.raw, inputs.unloaded)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop snapshots with a null id, as staging does."""
    return curation.drop_null_keys(Inputs(spark, data_dir).raw, ["id"])


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each listing, before any cleaning."""
    return curation.newest_snapshots(Inputs(spark, data_dir).raw)


def keep_operating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter staged listings to the operating businesses that feed the dimension."""
    return curation.keep_operating(Inputs(spark, data_dir).staged)


def clean_place_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the annotation, comma and state code from each distinct raw city name."""
    return _summarize_transform(
        Inputs(spark, data_dir).raw, "city", text.clean_place_name(col("given"))
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the capitalization of each distinct raw city name."""
    return _summarize_transform(
        Inputs(spark, data_dir).raw, "city", text.title_case(col("given"))
    )


def default_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw price to its value in the dimension."""
    return _summarize_transform(
        Inputs(spark, data_dir).raw, "price", listing.default_price(col("given"))
    )


def category_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the titles from each distinct categories JSON string."""
    titles = listing.category_titles(col("given"))
    return _summarize_transform(Inputs(spark, data_dir).raw, "categories", titles)


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct list of transaction codes to its labels in the result table."""
    labels = display.label_transactions(col("given"))
    return _summarize_transform(Inputs(spark, data_dir).raw, "transactions", labels)


def popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating, review count and popularity score of each operating listing."""
    listings = Inputs(spark, data_dir).listings
    return listings.select("id", "rating", "review_count", "popularity_score")


def with_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business hours JSON of each dimension row that has it."""
    return curation.filter_has_hours(Inputs(spark, data_dir).dimension)


def explode_hour_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode business hours into one row per block, leaving the period fields as strings."""
    return curation.explode_hour_blocks(with_hours(spark, data_dir))


def period_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed opening periods of each operating listing."""
    return curation.explode_periods(Inputs(spark, data_dir).listings).select(
        "id", "period.*"
    )


def parse_hhmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct opening or closing time into seconds; null if it cannot be parsed."""
    blocks = explode_hour_blocks(spark, data_dir)
    times = blocks.selectExpr("explode(concat(open.start, open.end)) AS time")
    return _summarize_transform(times, "time", hours.parse_hhmm(col("given")))


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each weekday number in the hours table to its name."""
    return _summarize_transform(
        _build_hours(spark, data_dir), "day_of_week", hours.day_name(col("given"))
    )


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw history is not empty."""
    return _run_checks_by_name("row_count", spark, data_dir)


def check_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every raw row has an id."""
    return _run_checks_by_name("missing_count", spark, data_dir)


def check_invalid_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every raw rating is within the valid range."""
    return _run_checks_by_name("invalid_percent", spark, data_dir)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a rebuild would produce one dimension row per restaurant."""
    return _run_checks_by_name("unique", spark, data_dir)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a rebuild would leave no nulls in the required columns of either mart."""
    return _run_checks_by_name("not_null", spark, data_dir)


def check_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a rebuild would contain only known cities."""
    return _run_checks_by_name("known_values", spark, data_dir)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every opening period would reference an existing restaurant after a rebuild."""
    return _run_checks_by_name("foreign_key", spark, data_dir)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every opening period would have a valid weekday after a rebuild."""
    return _run_checks_by_name("accepted_values", spark, data_dir)


def filter_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the dimension by the featured search's cities."""
    return search.filter_cities(Inputs(spark, data_dir).dimension, FEATURED_CITIES)


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the dimension by the featured search's categories."""
    return search.filter_categories(
        Inputs(spark, data_dir).dimension, FEATURED_CATEGORIES
    )


def filter_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the dimension by the featured search's transaction types."""
    return search.filter_transactions(
        Inputs(spark, data_dir).dimension, FEATURED_TRANSACTIONS
    )


def hours_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening periods on the featured search's day."""
    return search.filter_hours_by_day(_build_hours(spark, data_dir), FEATURED_DAY)


def period_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening periods that cover the featured search's day and time."""
    return search.filter_periods_covering(
        _build_hours(spark, data_dir), FEATURED_DAY, search.DEFAULT_TIME
    )


def open_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the dimension to restaurants open at the featured search's day and time."""
    dimension = Inputs(spark, data_dir).dimension
    return search.filter_open_at(
        dimension, _build_hours(spark, data_dir), FEATURED_DAY, search.DEFAULT_TIME
    )


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension rows matching the featured categories, along with the total rows."""
    counts = search.match_counts(Inputs(spark, data_dir).dimension)
    return filter_categories(spark, data_dir).agg(*counts)


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and popularity over the full dimension."""
    return Inputs(spark, data_dir).dimension.agg(*search.average_scores())


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cities in the full dimension."""
    return Inputs(spark, data_dir).dimension.agg(search.count_distinct_cities())


def format_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted search page KPIs with no filters applied."""
    dimension = Inputs(spark, data_dir).dimension
    return search.format_kpis(search.compute_kpis(dimension, dimension))


def city_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for the city filter."""
    return search.build_facet_options(Inputs(spark, data_dir).dimension, ["city"])


def category_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for the category filter."""
    return search.build_facet_options(Inputs(spark, data_dir).dimension, ["category"])


def transaction_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for the transaction filter."""
    return search.build_facet_options(
        Inputs(spark, data_dir).dimension, ["transaction"]
    )


def result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unranked result table for the full dimension."""
    return search.build_result_table(Inputs(spark, data_dir).dimension)


def listing_at_position(
    spark: SparkSession, data_dir: str, position: int = 0
) -> DataFrame:
    """Return the row at `position` in the unfiltered ranking, defaulting to the first."""
    return search.get_listing_at_position(result_table(spark, data_dir), position)


def lookup_listing(
    spark: SparkSession, data_dir: str, listing_id: str | None = None
) -> DataFrame:
    """Look up a restaurant's dimension row, defaulting to the one with the most locate requests."""
    inputs = Inputs(spark, data_dir)
    request_counts = (
        inputs.requests.distinct().groupBy(expr("listing_id AS id")).count()
    )
    request_counts = request_counts.join(inputs.listings, "id", "left_semi")
    most_requested_id = request_counts.agg(
        expr("min_by(id, struct(-count, id))")
    ).scalar()
    return search.lookup_listing(
        inputs.dimension, most_requested_id if listing_id is None else listing_id
    )


def mappable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension rows that can be shown as map markers."""
    return maps.mappable_listings(Inputs(spark, data_dir).dimension)


def _read_served_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = Inputs(spark, data_dir).pages
    return payloads.extract_snapshots(payloads.read_search_pages(pages, LOADED_PAYLOAD))


def _build_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.build_hours(Inputs(spark, data_dir).dimension)


def _summarize_transform(df: DataFrame, column: str, result: Column) -> DataFrame:
    """Return each distinct column value as `given`, with its transformed `result` and `n_rows`."""
    counts = df.groupBy(col(column).alias("given")).count()
    return counts.select("given", result.alias("result"), col("count").alias("n_rows"))


def _run_checks_by_name(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks called `name` on computed, unpublished layers and return their report."""
    inputs = Inputs(spark, data_dir)
    suites = [
        gates.raw_checks(inputs.raw),
        gates.dimension_checks(inputs.dimension, inputs.known_cities),
        gates.hours_checks(curation.build_hours(inputs.dimension), inputs.dimension),
    ]
    filtered_suites = (
        replace(suite, checks=[check for check in suite.checks if check.name == name])
        for suite in suites
    )
    return reduce(
        DataFrame.unionByName,
        (suite.report() for suite in filtered_suites if suite.checks),
    )
