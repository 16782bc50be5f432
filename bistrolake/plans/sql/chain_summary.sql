SELECT
    {{folded_name}} AS chain_key,
    first(name ORDER BY n_named_so DESC, name) AS chain_name,
    count(*) AS n_branches,
    count(DISTINCT city) AS n_cities,
    avg(rating) AS avg_rating,
    min(rating) AS min_rating,
    max(rating) AS max_rating,
    first(id ORDER BY popularity_score DESC NULLS LAST, id) AS top_id
FROM (SELECT *, count(*) OVER (PARTITION BY name) AS n_named_so FROM {{restaurants}})
WHERE chain_key != ''
GROUP BY chain_key
HAVING n_branches >= 3
