SELECT
    request_id, listing_id, requested_at,
    ingestion_timestamp AS snapshot_at, rating, review_count, price, is_closed
FROM locate_requests
LEFT JOIN raw_listings ON id = listing_id AND ingestion_timestamp <= requested_at
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY ingestion_timestamp DESC, ingest_seq DESC
) = 1
