-- Each located listing beside every located anchor.
SELECT
    id, b.name, popularity_score, anchor_id, a.name AS anchor_name,
    if(anchor_id IS NULL, NULL, {{distance_a_b}}) AS distance_m,
    distance_m <= radius_m AS is_inside
FROM {{located_listings}} AS b
LEFT JOIN (SELECT * FROM anchors WHERE {{is_located}}) AS a ON true
