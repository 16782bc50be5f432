SELECT
    id, name, rating, review_count, coalesce(price, 'Unknown') AS price, categories,
    {{titles_of_row}} AS category_titles, latitude, longitude,
    {{score_of_row}} AS popularity_score, is_closed, address1, address2, address3, city, city_raw,
    zip_code, state, country, transactions, business_hours, ingestion_timestamp
FROM {{map_city_aliases}}
WHERE NOT is_closed
