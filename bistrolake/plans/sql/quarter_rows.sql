-- The newest snapshot of each listing in each quarter; unstamped rows form a null quarter.
SELECT
    *,
    {{quarter_of_row}} AS quarter_start,
    count(*) OVER (PARTITION BY id, quarter_start) AS n_rows
FROM raw_listings
QUALIFY row_number() OVER (
    PARTITION BY id, quarter_start ORDER BY ingestion_timestamp DESC, ingest_seq DESC
) = 1
