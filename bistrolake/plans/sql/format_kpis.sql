SELECT
    *,
    n_matches || ' restaurants' AS subtitle,
    coalesce(
        round(try_cast(avg_rating AS DECIMAL(30, 10)), 2)::VARCHAR, avg_rating::VARCHAR, '–'
    ) AS rating_text,
    coalesce(
        round(try_cast(avg_popularity AS DECIMAL(30, 10)), 1)::VARCHAR, avg_popularity::VARCHAR, '–'
    ) AS popularity_text
FROM (SELECT count(*) AS n_matches, count(*) AS n_total FROM {{build_dimension}}),
    {{average_scores}},
    {{distinct_cities}}
