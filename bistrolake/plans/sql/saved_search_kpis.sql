SELECT
    *,
    n_matches || ' restaurants' || if(n_matches = n_total, '', ' (of ' || n_total || ' total)')
        AS subtitle,
    coalesce(
        round(try_cast(avg_rating AS DECIMAL(30, 10)), 2)::VARCHAR, avg_rating::VARCHAR, '–'
    ) AS rating_text,
    coalesce(
        round(try_cast(avg_popularity AS DECIMAL(30, 10)), 1)::VARCHAR, avg_popularity::VARCHAR, '–'
    ) AS popularity_text
FROM (
    SELECT
        search_id,
        count(id) AS n_matches,
        (SELECT count(*) FROM {{build_dimension}}) AS n_total,
        avg(rating) AS avg_rating,
        avg(popularity_score) AS avg_popularity,
        count(DISTINCT city) AS n_cities
    FROM saved_searches LEFT JOIN {{ranked_matches}} USING (search_id)
    GROUP BY search_id
)
