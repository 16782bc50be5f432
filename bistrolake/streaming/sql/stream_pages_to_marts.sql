WITH grown AS MATERIALIZED (
    SELECT * FROM raw_listings
    UNION ALL BY NAME
    SELECT
        *,
        (SELECT coalesce(max(ingest_seq), 0) FROM raw_listings)
            + row_number() OVER (ORDER BY response_id, page_pos) AS ingest_seq
    FROM {{stream_land_pages}}
    WHERE destination = 'raw'
)
SELECT * FROM (
    WITH raw_listings AS (SELECT * FROM grown)
    SELECT
        id, n_snapshots, n_landed, coalesce(n_dimension, 0) AS n_dimension,
        coalesce(n_periods, 0) AS n_periods, name, city, popularity_score, ingestion_timestamp
    FROM (SELECT id, count(*) AS n_snapshots, count(response_id) AS n_landed FROM grown GROUP BY id)
    LEFT JOIN (SELECT id, count(*) AS n_dimension FROM {{build_dimension}} GROUP BY id) USING (id)
    LEFT JOIN (
        SELECT restaurant_id AS id, count(*) AS n_periods FROM {{build_opening_hours}} GROUP BY id
    ) USING (id)
    LEFT JOIN {{restaurants}} USING (id)
)
