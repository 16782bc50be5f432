SELECT
    anchor_id,
    row_number() OVER (
        PARTITION BY anchor_id ORDER BY popularity_score DESC NULLS LAST, id
    )::INT AS place,
    id, name, popularity_score, distance_m,
    count(*) OVER (PARTITION BY anchor_id) AS n_within
FROM {{anchor_distances}}
WHERE is_inside
QUALIFY place <= 10
