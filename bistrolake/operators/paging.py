"""Replay pagination from the response log to derive retained pages and cell and run outcomes.

The collector paginates a run's cells in order. It stops each cell at the first non-full page and
never requests a refused offset again in later cells. Replay needs no sequential scan of a run,
since a cell has at most 20 pages and a run has at most 20 offset caps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from bistrolake.operators.payloads import HTTP_OFFSET_REFUSED, HTTP_OK, body_listings
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.ranking import latest_per_key
from bistrolake.sources.schemas import payload_fields, to_struct_type
from bistrolake.sources.scratch import materialize

# The search API returns 50 listings per page and at most 1000 per cell.
PAGE_SIZE = 50
MAX_OFFSET = 950

CELL_KEYS = ("run_id", "anchor_id", "quadrant")
IS_BROKEN = "outcome IN ('error', 'missing')"


def replay_paging(pages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return one row per logged cell with `cap_in_force`, `outcome`, `found_cap` and `kept_pages`.

    If `fields` is given, each retained page includes its `listings` with those payload fields.
    """
    cell_summaries = materialize(
        summarize_cell_pages(_get_latest_attempts(pages, fields))
    )
    # Refusals beyond the active cap are unreachable, but safe to include as they cannot lower it.
    refusals = cell_summaries.filter("stop = 'refused'").selectExpr(
        *CELL_KEYS, f"(n_full - 1) * {PAGE_SIZE} AS found_cap"
    )
    return trim_page_runs(with_running_offset_cap(cell_summaries, refusals))


def _get_latest_attempts(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Summarize the latest response per cell and offset as `page`, without shuffling bodies."""
    listings = body_listings(to_struct_type(payload_fields("id", *fields)))
    is_valid_offset = (
        f"page_offset BETWEEN 0 AND {MAX_OFFSET} AND page_offset % {PAGE_SIZE} = 0"
    )
    kind_expr = f"""
        CASE WHEN http_status = {HTTP_OFFSET_REFUSED} THEN 'refused'
             WHEN listings IS NULL THEN 'error'
             WHEN size(listings) < {PAGE_SIZE} THEN 'exhausted'
             ELSE 'full'
        END AS kind
    """
    summary_fields = [
        "page_offset",
        "response_id",
        kind_expr,
        "size(listings) AS n_listings",
        "size(filter(listings, listing -> listing.id IS NULL)) AS n_without_id",
        *(["listings"] if fields else []),
    ]
    summaries = pages.withColumn(
        "listings", when(col("http_status") == HTTP_OK, listings)
    ).selectExpr(
        *CELL_KEYS,
        "response_id",
        # Invalid offsets only indicate that the cell was logged, so they share one null key.
        f"IF({is_valid_offset}, page_offset, NULL) AS slot",
        f"IF({is_valid_offset}, struct({', '.join(summary_fields)}), NULL) AS page",
    )
    return latest_per_key(summaries, [*CELL_KEYS, "slot"], ["response_id"])


def summarize_cell_pages(attempts: DataFrame) -> DataFrame:
    """Return each cell's `pages`, leading full page count and `stop` reason, ignoring caps."""
    is_contiguous = f"(page, i) -> page.page_offset = i * {PAGE_SIZE}"
    n_full = f"size(filter(filter(pages, page -> page.kind = 'full'), {is_contiguous}))"
    has_next_page = f"get(pages, n_full).page_offset = n_full * {PAGE_SIZE}"
    return (
        attempts.groupBy(*CELL_KEYS)
        .agg(expr("sort_array(collect_list(page)) AS pages"))
        .selectExpr("*", f"{n_full} AS n_full")
        .selectExpr(
            "*", f"IF({has_next_page}, get(pages, n_full).kind, 'missing') AS stop"
        )
    )


def with_running_offset_cap(cells: DataFrame, refusals: DataFrame) -> DataFrame:
    """Add `cap_in_force`: the minimum `found_cap` among the run's earlier cells in `refusals`."""
    caps = (
        refusals.groupBy("run_id", "found_cap")
        .agg(expr("min(struct(anchor_id, quadrant)) AS found_in"))
        .groupBy("run_id")
        .agg(expr("collect_list(struct(found_in, found_cap)) AS caps"))
    )
    prior_caps = (
        "filter(caps, cap -> cap.found_in < struct(anchor_id, quadrant)).found_cap"
    )
    return skew_join(cells, caps, ["run_id"], "left").selectExpr(
        *cells.columns, f"least({MAX_OFFSET}L, array_min({prior_caps})) AS cap_in_force"
    )


def trim_page_runs(cell_summaries: DataFrame) -> DataFrame:
    """Truncate each cell's pages at its stop condition or `cap_in_force`, whichever is first."""
    max_pages = f"(cap_in_force DIV {PAGE_SIZE} + 1)"
    trimmed = cell_summaries.selectExpr(
        "*",
        f"IF(n_full >= {max_pages}, 'capped', stop) AS outcome",
        f"least({max_pages}, n_full + IF(stop = 'exhausted', 1, 0)) AS n_pages",
    ).selectExpr("*", "slice(pages, 1, CAST(n_pages AS int)) AS kept_pages")
    return trimmed.selectExpr(
        *CELL_KEYS,
        "cap_in_force",
        "outcome",
        "n_pages",
        "aggregate(kept_pages.n_listings, 0L, (total, n) -> total + n) AS n_listings",
        f"IF(outcome = 'refused', (n_pages - 1) * {PAGE_SIZE}, NULL) AS found_cap",
        "aggregate(kept_pages.n_without_id, 0L, (total, n) -> total + n) AS n_without_id",
        "kept_pages",
    )


def cell_yield(cells: DataFrame) -> DataFrame:
    """Return the metrics of replayed cells without their page data."""
    return cells.drop("n_without_id", "kept_pages")


def explode_retained_listings(cells: DataFrame) -> DataFrame:
    """Explode each replayed cell's retained pages to one row per listing with its parsed fields."""
    return cells.selectExpr(*CELL_KEYS, "inline(flatten(kept_pages.listings))")


def assess_runs(cells: DataFrame) -> DataFrame:
    """Return each run's totals and `verdict`, with a `cause` unless it is `accepted`.

    A run is `failed` if a cell stopped on an error or missing page, and `rejected` if a listing
    has no id. Runs with loadable rows get a `version` hashed from their source response ids.
    """
    first_failure = (
        f"min(IF({IS_BROKEN}, struct(anchor_id, quadrant, n_pages, outcome), NULL))"
    )
    runs = cells.groupBy("run_id").agg(
        expr("count(*) AS n_cells"),
        expr("sum(n_listings) AS n_fetched"),
        expr("sum(n_without_id) AS n_without_id"),
        expr(f"least({MAX_OFFSET}L, min(found_cap)) AS final_cap"),
        expr(f"{first_failure} AS broke"),
        expr(
            "bit_xor(IF(n_listings > 0, xxhash64(kept_pages.response_id), NULL)) AS sources"
        ),
        expr("min(array_min(kept_pages.response_id)) AS first_response"),
    )
    verdict_expr = """
        CASE WHEN broke IS NOT NULL THEN 'failed'
             WHEN n_without_id > 0 THEN 'rejected'
             ELSE 'accepted'
        END AS verdict
    """
    cause_expr = f"""
        CASE WHEN broke IS NOT NULL THEN format_string(
                 '%s at offset %d of anchor %d, quadrant %d',
                 broke.outcome, broke.n_pages * {PAGE_SIZE}, broke.anchor_id, broke.quadrant)
             WHEN n_without_id > 0 THEN format_string('listings without id: %d', n_without_id)
        END AS cause
    """
    version_expr = "IF(broke IS NULL AND n_without_id = 0, sources, NULL) AS version"
    return runs.selectExpr("*", verdict_expr, cause_expr, version_expr).drop(
        "broke", "sources"
    )
