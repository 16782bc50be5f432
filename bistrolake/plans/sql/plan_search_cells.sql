WITH cells AS (
    SELECT
        anchor_id, quadrant, area_id,
        row_number() OVER (PARTITION BY area_id ORDER BY anchor_id, quadrant) - 1 AS cell_seq,
        latitude + north * (radius_m // 2) / 111000 AS latitude,
        longitude + east * (radius_m // 2) / (111000 * cos(radians(latitude))) AS longitude,
        radius_m // 2 AS radius_m
    FROM anchors, {{quadrants}}
    WHERE abs(latitude) < 90 AND abs(longitude) <= 180 AND radius_m > 0
)
SELECT b.*, {{distance_a_b}} AS anchor_distance_m
FROM anchors AS a JOIN cells AS b ON a.anchor_id = b.anchor_id
