WITH typed AS (
    SELECT
        *,
        [
            text IS NOT NULL
                AND coalesce(json_type(try_cast(text AS JSON)), '') NOT IN ('ARRAY', 'NULL')
            FOR text IN [categories, business_hours]
        ] AS bad_json
    FROM raw_listings
)
SELECT
    ingest_seq,
    id,
    list_filter([
        if(rating < 0 OR rating > 5 OR isnan(rating), 'rating', NULL),
        if(review_count < 0, 'review_count', NULL),
        if(abs(latitude) > 90 OR abs(longitude) > 180 OR isnan(latitude) OR isnan(longitude),
            'coordinates', NULL),
        if(ingestion_timestamp IS NULL, 'ingestion_timestamp', NULL),
        if(bad_json[1], 'categories', NULL),
        if(bad_json[2], 'business_hours', NULL)
    ], lambda fault: fault IS NOT NULL) AS faults,
    count(*) AS n_copies
FROM typed
WHERE len(faults) > 0
GROUP BY ALL
