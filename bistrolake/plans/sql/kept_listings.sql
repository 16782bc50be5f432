-- Every listing on a page that paging keeps, with whether its run failed.
WITH cells AS (
    SELECT *, bool_or(outcome IN ('error', 'missing')) OVER (PARTITION BY run_id) AS run_failed
    FROM {{cell_yield}}
)
SELECT *, listing ->> 'id' AS id
FROM (
    SELECT
        run_id, anchor_id, quadrant, page_offset, response_id, fetched_at, run_failed,
        unnest(range(len(listings))) AS page_pos,
        unnest(listings) AS listing
    FROM {{final_attempts}} JOIN cells USING (run_id, anchor_id, quadrant)
    WHERE list_contains(range(0, 50 * n_pages, 50), page_offset)
)
