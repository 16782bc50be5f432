-- Takes the cells of each run one after another, handing on the cap as a collector does.
WITH RECURSIVE attempts AS MATERIALIZED (
    SELECT * EXCLUDE (body, listings), len(listings) AS n FROM {{final_attempts}}
), visits AS (
    SELECT
        run_id, anchor_id, quadrant, page_offset, n,
        CASE
            WHEN response_id IS NULL THEN 'missing'
            WHEN http_status = 400 THEN 'refused'
            WHEN n IS NULL THEN 'error'
            WHEN n < 50 THEN 'exhausted'
        END AS stop
    FROM (
        SELECT *, unnest(range(0, 1000, 50)) AS page_offset
        FROM (SELECT DISTINCT run_id, anchor_id, quadrant FROM attempts)
    )
    LEFT JOIN attempts USING (run_id, anchor_id, quadrant, page_offset)
), cells AS MATERIALIZED (
    SELECT
        run_id, anchor_id, quadrant,
        row_number() OVER (PARTITION BY run_id ORDER BY anchor_id, quadrant) AS turn,
        list(n ORDER BY page_offset) AS sizes,
        coalesce(min(page_offset) FILTER (stop IS NOT NULL), 1000) AS stop_offset,
        arg_min(stop, page_offset) AS stop
    FROM visits
    GROUP BY run_id, anchor_id, quadrant
), caps AS (
    SELECT run_id, turn, 950::BIGINT AS cap FROM cells WHERE turn = 1
    UNION ALL
    SELECT run_id, turn + 1, if(stop = 'refused' AND stop_offset <= cap, stop_offset - 50, cap)
    FROM caps JOIN cells USING (run_id, turn)
)
SELECT
    run_id, anchor_id, quadrant,
    cap AS cap_in_force,
    if(stop_offset <= cap, stop, 'capped') AS outcome,
    least(stop_offset, cap + 50) // 50 + (outcome = 'exhausted')::INT AS n_pages,
    coalesce(list_sum(sizes[:n_pages]), 0)::BIGINT AS n_listings,
    if(outcome = 'refused', stop_offset - 50, NULL) AS found_cap
FROM cells JOIN caps USING (run_id, turn)
