WITH moments AS (
    SELECT
        id,
        ingestion_timestamp AS moment,
        struct_pack(name, rating, price, is_closed, address1, city) AS tracked
    FROM raw_listings
    WHERE moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, moment ORDER BY ingest_seq DESC) = 1
), marked AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY moment) AS starts
    FROM moments
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY moment) AS version_no
    FROM marked
)
SELECT
    id,
    version_no,
    min(moment) AS valid_from,
    lead(min(moment)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS n_snapshots,
    unnest(arg_min(tracked, moment))
FROM numbered
GROUP BY id, version_no
