WITH texts AS (
    SELECT
        {{quarter_of_row}} AS quarter_start,
        id, name, if(rating = 0, 0, rating)::VARCHAR AS rating,
        review_count::VARCHAR AS review_count, price, is_closed::VARCHAR AS is_closed,
        address1, city, zip_code, categories, business_hours
    FROM raw_listings
)
SELECT
    quarter_start,
    column_name,
    count(*) AS n_rows,
    count(*) - count(text) AS n_null,
    count(*) FILTER (text IN ('', '[]')) AS n_empty,
    count(DISTINCT text) AS n_distinct
FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE quarter_start)))
GROUP BY ALL
