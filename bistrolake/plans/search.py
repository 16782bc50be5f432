"""Jobs that serve the search page and its map.

If `target` is set, they read the marts published there. Otherwise they compute the data they need
from the history in the input directory.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bistrolake.operators import maps, saved_searches, search
from bistrolake.plans import stages
from bistrolake.plans.inputs import Inputs
from bistrolake.plans.refresh import full_refresh
from bistrolake.primitives.parallel import run_concurrently
from bistrolake.primitives.ranking import top_k_per_group
from bistrolake.sources.warehouse import Warehouse

# Default search filters, used when none are provided.
FEATURED_CITIES = ("Quorvby Bay", "West Velmica")
FEATURED_CATEGORIES = ("Noodle Houses", "Taprooms")
FEATURED_TRANSACTIONS = ("delivery",)
FEATURED_DAY = "Monday"


def serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    skip_refresh: bool = False,
) -> DataFrame:
    """Refresh the warehouse, then publish the search page tables for every saved search.

    Publishes `choices`, `results`, `markers` and `figures` under `page` and returns `figures`.
    If the raw quality gate stops the refresh, the previously published marts are served.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, target)
    stages.get_or_build_marts(warehouse, inputs)
    if not skip_refresh:
        full_refresh(spark, data_dir, warehouse.root)
    dimension = warehouse.dimension.read()
    hours = warehouse.hours.read()
    results = saved_searches.get_full_results(dimension, hours, inputs.searches)
    tables = {
        "choices": search.build_facet_options(dimension),
        "results": search.build_result_table(results, keep=["search_id", "row_pos"]),
        "markers": maps.marker_labels(results, keep=["search_id"]),
    }
    writes = (
        partial(warehouse.publish, f"page/{name}", df) for name, df in tables.items()
    )
    facets, _, markers = run_concurrently(spark, *writes)
    metrics = saved_searches.compute_page_metrics(
        results, dimension, inputs.searches, markers, facets
    )
    return warehouse.publish("page/figures", metrics)


def search_restaurants(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cities: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    transactions: Sequence[str] | None = None,
    day: str | None = None,
    at_time: int | None = None,
) -> DataFrame:
    """Run one search against the published marts and return the ranked result table.

    Omitted or empty filters are ignored. If all are omitted, the featured search is used.
    The time defaults to 19:00.
    """
    filters = cities, categories, transactions, day
    if all(value is None for value in filters):
        filters = (
            FEATURED_CITIES,
            FEATURED_CATEGORIES,
            FEATURED_TRANSACTIONS,
            FEATURED_DAY,
        )
    marts = stages.get_or_build_marts(
        Warehouse.open(spark, target), Inputs(spark, data_dir)
    )
    return search.rank_by_popularity(
        search.build_result_table(search.search(*marts, *filters, at_time))
    )


def rank_by_popularity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the unfiltered result table, ranked by popularity."""
    dimension = _load_dimension(Inputs(spark, data_dir), target)
    return search.rank_by_popularity(search.build_result_table(dimension))


def facet_options(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List the sorted options for the city, category and transaction filters."""
    return search.build_facet_options(_load_dimension(Inputs(spark, data_dir), target))


def saved_search_results(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rank all matches of every saved search."""
    inputs = Inputs(spark, data_dir)
    return saved_searches.saved_search_results(
        _load_dimension(inputs, target), inputs.searches
    )


def saved_search_kpis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute and format the KPIs for every saved search."""
    inputs = Inputs(spark, data_dir)
    return saved_searches.saved_search_kpis(
        _load_dimension(inputs, target), inputs.searches
    )


def saved_search_facet_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the restaurants that each alternative facet option would match, per saved search."""
    inputs = Inputs(spark, data_dir)
    return saved_searches.saved_search_facet_counts(
        _load_dimension(inputs, target), inputs.searches
    )


def selected_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the restaurant and its position for the selected row of each saved search."""
    inputs = Inputs(spark, data_dir)
    return saved_searches.selected_listings(
        _load_dimension(inputs, target), inputs.searches
    )


def locate_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Look up the restaurant for each locate request, ignoring search filters."""
    inputs = Inputs(spark, data_dir)
    restaurants = (
        _load_unique_restaurants(inputs, target) if target else inputs.restaurants
    )
    return maps.locate_listings(restaurants, inputs.requests)


def map_markers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the marker position and labels for each restaurant with coordinates."""
    return maps.marker_labels(_load_dimension(Inputs(spark, data_dir), target))


def map_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster markers into grid cells at six zoom levels."""
    inputs = Inputs(spark, data_dir)
    return maps.cluster_points(
        _load_unique_restaurants(inputs, target) if target else inputs.listings
    )


def _load_dimension(inputs: Inputs, target: str | None) -> DataFrame:
    if not target:
        return inputs.dimension
    dimension, _ = stages.get_or_build_marts(
        Warehouse.open(inputs.spark, target), inputs
    )
    return dimension


def _load_unique_restaurants(inputs: Inputs, target: str) -> DataFrame:
    """Load the published dimension, deduplicated by `id`, keeping the city that sorts first."""
    return top_k_per_group(_load_dimension(inputs, target), ["id"], ["city"], 1).drop(
        "place"
    )
