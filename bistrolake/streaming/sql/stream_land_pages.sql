SELECT
    response_id,
    page_pos,
    if(flat.id IS NULL OR flat.rating < 0 OR flat.rating > 5, 'quarantine', 'raw') AS destination,
    unnest(flat)
FROM (SELECT *, {{flat_listing}} AS flat FROM {{served_listings}})
