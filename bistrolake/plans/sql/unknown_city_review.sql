WITH unrecognised AS (
    SELECT *, count(*) OVER (PARTITION BY city, city_raw) AS n_spelt_so
    FROM {{build_dimension}} ANTI JOIN known_cities USING (city)
    WHERE city IS NOT NULL
)
SELECT
    city,
    count(*) AS n_rows,
    count(DISTINCT id) AS n_listings,
    count(DISTINCT city_raw) AS n_spellings,
    first(city_raw ORDER BY n_spelt_so DESC, city_raw) AS top_spelling,
    max(ingestion_timestamp) AS last_seen
FROM unrecognised
GROUP BY city
