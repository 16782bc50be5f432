SELECT
    search_id,
    facet,
    facet_value,
    count(DISTINCT tried.id) AS n_restaurants,
    bool_or(list_contains(
        CASE facet
            WHEN 'city' THEN cities
            WHEN 'category' THEN saved_searches.categories
            ELSE saved_searches.transactions
        END,
        facet_value
    ) IS TRUE) AS is_selected
FROM {{filter_outcomes}} AS tried
JOIN {{facet_values}} AS own ON own.id = tried.id AND own.city IS NOT DISTINCT FROM tried.city
JOIN saved_searches USING (search_id)
WHERE len(failed_facets) = 0 OR failed_facets = [facet]
GROUP BY ALL
