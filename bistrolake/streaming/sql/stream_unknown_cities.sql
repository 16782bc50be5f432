WITH sightings AS (
    SELECT ingest_seq, ingestion_timestamp, coalesce(min(canonical_city), spelling.city) AS city
    FROM raw_listings
    JOIN {{clean_city_names}} AS spelling ON city_raw = raw_listings.city
    LEFT JOIN city_aliases ON raw_city = spelling.city
    GROUP BY ingest_seq, ingestion_timestamp, spelling.city
)
SELECT
    city,
    count(*) AS n_snapshots,
    min(ingestion_timestamp) AS first_seen,
    max(ingestion_timestamp) AS last_seen
FROM sightings ANTI JOIN known_cities USING (city)
GROUP BY city
