WITH flags AS (
    SELECT id, ingestion_timestamp AS changed_at, arg_max(is_closed, ingest_seq) AS is_closed
    FROM raw_listings
    WHERE ingestion_timestamp IS NOT NULL AND is_closed IS NOT NULL
    GROUP BY ALL
)
SELECT
    id,
    changed_at,
    lag(changed_at) OVER in_order AS previous_at,
    if(is_closed, 'closed', 'reopened') AS transition
FROM flags
WINDOW in_order AS (PARTITION BY id ORDER BY changed_at)
QUALIFY is_closed != lag(is_closed) OVER in_order
