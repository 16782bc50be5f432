WITH sightings AS (
    SELECT
        id,
        count(DISTINCT {{quarter_of_row}})::INT AS n_quarters_seen,
        timezone('UTC', max(max(ingestion_timestamp)) OVER ())::DATE AS today
    FROM raw_listings
    GROUP BY id
)
SELECT
    id,
    name,
    ingestion_timestamp AS last_seen,
    (today - timezone('UTC', last_seen)::DATE)::INT AS days_unseen,
    n_quarters_seen
FROM {{current_listings}} JOIN sightings USING (id)
WHERE last_seen IS NULL OR days_unseen > 180
