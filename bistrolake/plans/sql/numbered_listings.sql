SELECT
    *,
    row_number() OVER (
        PARTITION BY run_id ORDER BY anchor_id, quadrant, page_offset, page_pos
    ) - 1 AS fetch_order
FROM {{kept_listings}}
WHERE NOT run_failed
