-- All ordered pairs of located listings within a kilometre, each listing with itself too.
WITH points AS MATERIALIZED (SELECT id, latitude, longitude FROM {{located_listings}})
SELECT a.id, b.id AS other_id, {{distance_a_b}} AS distance_m
FROM points AS a JOIN points AS b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
WHERE distance_m <= 1000
