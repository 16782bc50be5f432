WITH stated AS (
    SELECT
        *,
        dense_rank() OVER (
            PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST, ingest_seq DESC
        ) AS age,
        raw_listings AS snapshot,
        unnest([
            'name', 'rating', 'review_count', 'price', 'categories', 'coordinates', 'is_closed',
            'location', 'transactions', 'business_hours'
        ]) AS field,
        unnest(range(10)) AS field_no,
        unnest([
            name IS NOT NULL, rating IS NOT NULL, review_count IS NOT NULL, price IS NOT NULL,
            categories NOT IN ('[]', 'null'), latitude + longitude IS NOT NULL,
            is_closed IS NOT NULL, city IS NOT NULL, transactions IS NOT NULL,
            business_hours NOT IN ('[]', 'null')
        ]) IS TRUE AS is_stated
    FROM raw_listings
    WHERE id IS NOT NULL
), sources AS (
    SELECT
        id,
        list(snapshot ORDER BY field_no) AS source,
        coalesce(list(field ORDER BY field_no) FILTER (age > 1), []) AS filled
    FROM (
        SELECT * FROM stated
        QUALIFY row_number() OVER (PARTITION BY id, field ORDER BY NOT is_stated, age) = 1
    )
    GROUP BY id
)
SELECT
    id, source[1].name AS name, source[2].rating AS rating, source[3].review_count AS review_count,
    source[4].price AS price, source[5].categories AS categories, source[6].latitude AS latitude,
    source[6].longitude AS longitude, ingestion_timestamp, source[7].is_closed AS is_closed,
    source[8].address1 AS address1, source[8].address2 AS address2, source[8].address3 AS address3,
    source[8].city AS city, source[8].zip_code AS zip_code, source[8].state AS state,
    source[8].country AS country, source[9].transactions AS transactions,
    source[10].business_hours AS business_hours, ingest_seq, filled
FROM sources JOIN {{latest_per_key}} USING (id)
