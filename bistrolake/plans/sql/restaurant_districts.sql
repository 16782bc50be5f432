WITH RECURSIVE near AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY id) AS n_near FROM {{neighbours}} WHERE distance_m <= 150
), links AS MATERIALIZED (
    SELECT id, other_id FROM near
    WHERE n_near >= 5 AND other_id IN (SELECT id FROM near WHERE n_near >= 5)
), reached (origin, id) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other_id)
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (id)
), cores AS (
    SELECT id AS other_id, min(origin) AS district FROM reached GROUP BY id
)
SELECT
    id,
    n_near,
    if(n_near >= 5, 'core', if(count(district) > 0, 'border', 'noise')) AS kind,
    min(district) AS district_id
FROM near LEFT JOIN cores USING (other_id)
GROUP BY id, n_near
