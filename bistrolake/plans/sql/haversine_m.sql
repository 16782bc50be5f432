SELECT
    run_id, anchor_id, quadrant, id, radius_m,
    if(b.latitude + b.longitude IS NULL, NULL, {{distance_a_b}}) AS distance_m
FROM (SELECT run_id, anchor_id, quadrant, unnest({{flat_listing}}) FROM {{kept_listings}}) AS b
JOIN {{plan_search_cells}} AS a USING (anchor_id, quadrant)
