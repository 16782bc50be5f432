WITH last_runs AS (
    SELECT area_id, max(run_id) AS run_id
    FROM search_pages JOIN anchors USING (anchor_id)
    GROUP BY ALL
), caps AS (
    SELECT area_id, min(found_cap) AS cap
    FROM last_runs JOIN {{cell_yield}} USING (run_id)
    GROUP BY ALL
)
SELECT
    anchor_id, quadrant, page_offset, latitude, longitude, radius_m,
    'restaurants' AS term,
    50 AS page_size,
    coalesce(page_offset > cap, false) AS beyond_last_cap
FROM {{plan_search_cells}}
LEFT JOIN caps USING (area_id)
CROSS JOIN range(0, 1000, 50) AS offsets (page_offset)
