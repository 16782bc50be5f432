-- Each dimension row's id and city beside each value that it has for a filter.
SELECT * FROM (
    SELECT id, city, facet, unnest(facet_values) AS facet_value
    FROM (
        SELECT
            id,
            city,
            unnest(['city', 'category', 'transaction']) AS facet,
            unnest([[city], category_titles, transactions]) AS facet_values
        FROM {{build_dimension}}
    )
)
WHERE facet_value IS NOT NULL
