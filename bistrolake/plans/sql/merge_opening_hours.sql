WITH grown AS MATERIALIZED {{grown_history}},
published AS MATERIALIZED {{build_opening_hours}},
merged AS MATERIALIZED (
    WITH raw_listings AS (SELECT * FROM grown) SELECT * FROM {{build_opening_hours}}
), tagged AS (
    SELECT restaurant_id, 'before' AS tag FROM published
    UNION ALL SELECT restaurant_id, 'after' FROM merged
    UNION ALL SELECT restaurant_id, 'added' FROM (FROM merged EXCEPT ALL FROM published)
    UNION ALL SELECT restaurant_id, 'removed' FROM (FROM published EXCEPT ALL FROM merged)
)
SELECT
    restaurant_id,
    count(*) FILTER (tag = 'before') AS n_before,
    count(*) FILTER (tag = 'after') AS n_after,
    count(*) FILTER (tag = 'added') AS n_added,
    count(*) FILTER (tag = 'removed') AS n_removed
FROM tagged
GROUP BY restaurant_id
HAVING n_added + n_removed > 0
