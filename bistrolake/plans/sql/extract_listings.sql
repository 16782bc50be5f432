SELECT
    run_id, fetch_order, anchor_id, quadrant, page_offset, response_id, id,
    listing ->> 'name' AS name
FROM {{numbered_listings}}
