SELECT
    id, name, rating, review_count, price, categories, latitude, longitude, ingestion_timestamp,
    is_closed, address1, address2, address3, newest.city AS city_raw, spelling.city, zip_code,
    state, country, transactions, business_hours
FROM {{latest_per_key}} AS newest
LEFT JOIN {{clean_city_names}} AS spelling ON spelling.city_raw = newest.city
