"""Extract sequenced listings and raw rows from replayed collection runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bistrolake.operators.paging import CELL_KEYS
from bistrolake.operators.payloads import (
    explode_listings,
    parse_bodies,
    filter_successful_responses,
    extract_snapshots,
)
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.ordered import (
    range_partition_sorted,
    with_exclusive_prefix_sum,
)
from bistrolake.primitives.parallel import spread
from bistrolake.sources.schemas import LANDED_LISTINGS, LOADED_LISTINGS, LOADED_PAYLOAD


def extract_listings(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the listings of `runs` with their `fetch_order` and the payload fields in `cells`."""
    offsets = _pages_in_order(cells, runs).select("response_id", "earlier_in_run")
    pages = cells.selectExpr(*CELL_KEYS, "inline(kept_pages)").join(
        offsets, "response_id"
    )
    return explode_listings(pages).selectExpr(
        "run_id",
        "earlier_in_run + page_pos AS fetch_order",
        "anchor_id",
        "quadrant",
        "page_offset",
        "response_id",
        "listing.*",
    )


def build_raw_rows(
    pages: DataFrame, cells: DataFrame, runs: DataFrame, first_seq: int
) -> DataFrame:
    """Build raw rows from the listings of `runs`, with `ingest_seq` starting at `first_seq`.

    Offsets are computed from page summaries, so response bodies are shuffled only once. Only
    retained responses that were logged more than once are sorted for deduplication.
    """
    pages_with_offsets = with_exclusive_prefix_sum(
        _pages_in_order(cells, runs), "earlier", col("n_listings")
    )
    offsets = pages_with_offsets.select("response_id", "earlier_in_run", "earlier")
    successful = filter_successful_responses(pages)
    offsets_with_counts = offsets.join(
        successful.groupBy("response_id").count(), "response_id"
    )
    responses = spread(successful, "response_id").join(
        offsets_with_counts.hint("shuffle_hash"), "response_id"
    )
    deduplicated = responses.filter("count > 1").dropDuplicates(["response_id"])
    unique_responses = responses.filter("count = 1").union(deduplicated)
    sequence_columns = {
        "fetch_order": expr("earlier_in_run + page_pos"),
        "ingest_seq": expr(f"earlier + page_pos + {first_seq}"),
    }
    snapshots = extract_snapshots(parse_bodies(unique_responses, LOADED_PAYLOAD))
    return snapshots.withColumns(sequence_columns).selectExpr(*LOADED_LISTINGS)


def extract_landed_listings(responses: DataFrame) -> DataFrame:
    """Return the rows of `build_landed_rows` without `ingest_seq`, avoiding a shuffle."""
    return extract_snapshots(responses.filter("response_id IS NOT NULL")).selectExpr(
        *LANDED_LISTINGS
    )


def build_landed_rows(responses: DataFrame, first_seq: int) -> DataFrame:
    """Extract all listings of distinct parsed responses, starting `ingest_seq` at `first_seq`."""
    sizes = responses.selectExpr("response_id", "size(listings) AS n").filter("n > 0")
    offsets = with_exclusive_prefix_sum(
        range_partition_sorted(sizes, ["response_id"]), "earlier", col("n")
    )
    responses_with_offsets = responses.join(
        offsets.select("response_id", "earlier"), "response_id"
    )
    snapshots = extract_snapshots(responses_with_offsets)
    return snapshots.selectExpr(
        *LANDED_LISTINGS, f"earlier + page_pos + {first_seq} AS ingest_seq"
    )


def next_ingest_seq(raw: DataFrame) -> int:
    """Return the highest `ingest_seq` in the raw history plus one, or 0 if there is none."""
    return raw.selectExpr("coalesce(max(ingest_seq) + 1, 0)").first()[0]


def _pages_in_order(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the non-empty retained pages of `runs` with their listing offset, `earlier_in_run`."""
    run_cells = skew_join(cells, runs.select("run_id"), ["run_id"], "left_semi")
    non_empty_pages = run_cells.selectExpr(*CELL_KEYS, "inline(kept_pages)").filter(
        "n_listings > 0"
    )
    sorted_pages = range_partition_sorted(
        non_empty_pages.drop("listings"), [*CELL_KEYS, "page_offset"]
    )
    return with_exclusive_prefix_sum(
        sorted_pages, "earlier_in_run", col("n_listings"), by=["run_id"]
    )
