SELECT id, quarter_start, ingest_seq, ingestion_timestamp, rating, review_count, is_closed, n_rows
FROM {{quarter_rows}}
