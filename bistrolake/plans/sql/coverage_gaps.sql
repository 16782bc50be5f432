WITH points AS MATERIALIZED (SELECT id, latitude, longitude FROM {{located_listings}}),
cells AS MATERIALIZED {{plan_search_cells}},
in_circle AS (
    SELECT anchor_id, id, true AS is_inside
    FROM anchors AS a JOIN points AS b ON {{distance_a_b}} <= radius_m
), in_cell AS MATERIALIZED (
    SELECT DISTINCT anchor_id, id, true AS is_covered
    FROM cells AS a JOIN points AS b ON {{distance_a_b}} <= radius_m
)
SELECT
    anchor_id,
    count(is_inside) AS n_inside,
    count(is_inside) FILTER (is_covered IS NULL) AS n_missed_own,
    count(is_inside) FILTER (id NOT IN (SELECT id FROM in_cell)) AS n_missed_all,
    count(is_covered) FILTER (is_inside IS NULL) AS n_beyond
FROM (SELECT DISTINCT anchor_id FROM cells)
LEFT JOIN (SELECT * FROM in_circle FULL JOIN in_cell USING (anchor_id, id)) USING (anchor_id)
GROUP BY anchor_id
