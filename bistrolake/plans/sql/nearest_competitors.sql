WITH listings AS MATERIALIZED (SELECT id, titles FROM {{located_listings}})
SELECT
    near.id,
    row_number() OVER (PARTITION BY near.id ORDER BY distance_m, other_id)::INT AS place,
    other_id AS rival_id,
    distance_m,
    len(list_intersect(own.titles, rival.titles))::INT AS n_shared
FROM {{neighbours}} AS near
JOIN listings AS own ON own.id = near.id
JOIN listings AS rival ON rival.id = other_id
WHERE near.id != other_id AND n_shared > 0
QUALIFY place <= 5
