WITH review AS MATERIALIZED (
    SELECT city AS raw_city, n_listings, lower(city) AS text FROM {{unknown_city_review}}
), closest AS (
    SELECT raw_city, b.city, {{edits_a_b}}::INT AS edit_distance
    FROM review AS a, (SELECT DISTINCT city, lower(city) AS text FROM known_cities) AS b
    WHERE raw_city != '' AND b.city IS NOT NULL
    QUALIFY edit_distance <= least(3, min(edit_distance) OVER (PARTITION BY raw_city))
)
SELECT raw_city, n_listings, min(city) AS canonical_city, edit_distance, count(city) AS n_tied
FROM review LEFT JOIN closest USING (raw_city)
GROUP BY ALL
