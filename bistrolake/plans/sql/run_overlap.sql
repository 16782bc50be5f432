WITH runs AS (
    SELECT
        run_id,
        count(*) AS n_cells,
        least(950, min(found_cap)) AS final_cap,
        bool_or(outcome IN ('error', 'missing')) AS failed
    FROM {{cell_yield}}
    GROUP BY run_id
)
SELECT
    run_id,
    n_cells,
    count(page_pos) AS n_fetched,
    count(DISTINCT id) AS n_distinct,
    count(page_pos) - count(id) AS n_without_id,
    final_cap,
    if(failed, 'failed', if(n_without_id > 0, 'rejected', 'accepted')) AS verdict
FROM runs LEFT JOIN {{kept_listings}} USING (run_id)
GROUP BY run_id, n_cells, final_cap, failed
