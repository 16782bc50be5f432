SELECT
    entry.key AS payload_key,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type)
    END AS json_type,
    count(*) AS n_listings,
    count(DISTINCT run_id) AS n_runs,
    min(fetched_at) AS first_seen,
    payload_key IN (
        'id', 'name', 'rating', 'review_count', 'price', 'categories', 'coordinates', 'is_closed',
        'location', 'transactions', 'business_hours'
    ) AS is_loaded
FROM {{served_listings}}, json_each(listing) AS entry
WHERE json_type(listing) = 'OBJECT'
GROUP BY 1, 2
