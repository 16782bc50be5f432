SELECT
    grid_level,
    floor(latitude * pow(2, grid_level))::BIGINT AS grid_row,
    floor(longitude * pow(2, grid_level))::BIGINT AS grid_col,
    count(*) AS n_listings,
    avg(latitude) AS latitude,
    avg(longitude) AS longitude,
    first(id ORDER BY popularity_score DESC NULLS LAST, id) AS top_id
FROM {{current_listings}}, unnest([0, 2, 4, 6, 8, 10]) AS levels (grid_level)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY 1, 2, 3
