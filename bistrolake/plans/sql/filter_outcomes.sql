-- Each saved search beside each dimension row that passes its hours filter, with the facets
-- whose list the row fails.
WITH moments AS (
    SELECT search_id, day, coalesce(at_time, 68400) AS at_time
    FROM saved_searches JOIN {{weekdays}} USING (day_name)
), open_then AS (
    SELECT DISTINCT search_id, id, true AS is_open
    FROM moments JOIN {{usable_periods}} ON {{covers_listed_day}}
)
SELECT
    search.search_id,
    place.*,
    list_distinct([
        if(len(cities) > 0 AND list_has_any(cities, [city]) IS NOT TRUE, 'city', NULL),
        if(len(search.categories) > 0
            AND list_has_any(search.categories, category_titles) IS NOT TRUE, 'category', NULL),
        if(len(search.transactions) > 0
            AND list_has_any(search.transactions, place.transactions) IS NOT TRUE,
            'transaction', NULL)
    ]) AS failed_facets
FROM saved_searches AS search
CROSS JOIN {{build_dimension}} AS place
LEFT JOIN open_then ON open_then.search_id = search.search_id AND open_then.id = place.id
WHERE day_name IS NULL OR is_open
