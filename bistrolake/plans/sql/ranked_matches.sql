SELECT
    *,
    row_number() OVER (
        PARTITION BY search_id ORDER BY popularity_score DESC NULLS LAST, id, city
    ) - 1 AS row_pos
FROM {{filter_outcomes}}
WHERE len(failed_facets) = 0
