WITH RECURSIVE points AS MATERIALIZED (SELECT id, latitude, longitude FROM {{located_listings}}),
tree AS (
    SELECT
        anchor_id, '' AS cell_path, latitude, longitude, radius_m,
        0::BIGINT AS n_listings,
        abs(latitude) < 90 AND abs(longitude) <= 180 AND radius_m > 0 AS is_split
    FROM anchors
    UNION ALL
    SELECT a.*, count(id), count(id) > 50 AND a.radius_m >= 200 AND abs(a.latitude) < 90
    FROM (
        SELECT
            anchor_id,
            cell_path || quadrant AS cell_path,
            latitude + north * (radius_m // 2) / 111000 AS latitude,
            longitude + east * (radius_m // 2) / (111000 * cos(radians(latitude))) AS longitude,
            radius_m // 2 AS radius_m
        FROM tree, {{quadrants}}
        WHERE is_split
    ) AS a
    LEFT JOIN points AS b ON {{distance_a_b}} <= a.radius_m
    GROUP BY a.anchor_id, a.cell_path, a.latitude, a.longitude, a.radius_m
)
SELECT * FROM tree WHERE cell_path != ''
