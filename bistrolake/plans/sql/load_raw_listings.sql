WITH accepted AS (
    SELECT * FROM {{numbered_listings}} QUALIFY bool_and(id IS NOT NULL) OVER (PARTITION BY run_id)
)
SELECT
    run_id,
    fetch_order,
    unnest({{flat_listing}}),
    (SELECT coalesce(max(ingest_seq), -1) FROM raw_listings)
        + row_number() OVER (ORDER BY run_id, fetch_order) AS ingest_seq
FROM accepted
