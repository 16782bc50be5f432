WITH stamped AS (
    SELECT *, {{quarter_of_row}} AS stamped_in FROM raw_listings
), as_of AS (
    SELECT *
    FROM (SELECT DISTINCT stamped_in AS quarter_start FROM stamped)
    JOIN stamped ON stamped_in <= quarter_start
    QUALIFY row_number() OVER (
        PARTITION BY quarter_start, id ORDER BY ingestion_timestamp DESC, ingest_seq DESC
    ) = 1
)
SELECT
    quarter_start,
    coalesce(canonical_city, spelling.city) AS city,
    count(*) AS n_restaurants,
    count(*) FILTER (stamped_in < quarter_start) AS n_carried,
    avg(rating) AS avg_rating,
    avg({{score_of_row}}) AS avg_popularity
FROM as_of
LEFT JOIN {{clean_city_names}} AS spelling ON spelling.city_raw = as_of.city
LEFT JOIN city_aliases ON raw_city = spelling.city
WHERE NOT is_closed
GROUP BY 1, 2
