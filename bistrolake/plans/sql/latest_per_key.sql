SELECT * FROM raw_listings
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST, ingest_seq DESC
) = 1
