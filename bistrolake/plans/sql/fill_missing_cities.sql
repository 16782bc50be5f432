WITH located AS MATERIALIZED (
    SELECT id, city, coalesce(city IN (SELECT city FROM known_cities), false) AS is_trusted
    FROM {{restaurants}}
    WHERE {{is_located}}
), voters AS (
    SELECT near.id, voter.city AS vote
    FROM {{neighbours}} AS near JOIN located AS voter ON voter.id = other_id AND is_trusted
    QUALIFY row_number() OVER (PARTITION BY near.id ORDER BY distance_m, other_id) <= 5
), votes AS (
    SELECT id, vote, count(*) AS n FROM voters GROUP BY ALL
)
SELECT
    id,
    city,
    first(vote ORDER BY n DESC, vote) AS suggested_city,
    coalesce(sum(n), 0)::INT AS n_voters,
    coalesce(max(n), 0)::INT AS n_votes
FROM located LEFT JOIN votes USING (id)
WHERE NOT is_trusted
GROUP BY ALL
