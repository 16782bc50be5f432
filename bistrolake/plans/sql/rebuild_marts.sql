WITH layers AS (
    SELECT 'staged' AS layer, id, city FROM {{stage_listings}}
    UNION ALL SELECT 'mapped', id, city FROM {{map_city_aliases}}
    UNION ALL SELECT 'dimension', id, city FROM {{build_dimension}}
    UNION ALL SELECT 'hours', restaurant_id, NULL FROM {{build_opening_hours}}
)
SELECT
    layer,
    stored_as,
    count(id) AS n_rows,
    count(DISTINCT id) AS n_ids,
    CASE WHEN layer != 'hours' THEN count(DISTINCT city) END AS n_cities
FROM (
    VALUES ('staged', 'view'), ('mapped', 'view'), ('dimension', 'table'), ('hours', 'table')
) AS storage (layer, stored_as)
LEFT JOIN layers USING (layer)
GROUP BY layer, stored_as
