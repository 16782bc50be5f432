SELECT
    id, latitude, longitude,
    name AS tooltip,
    concat_ws(' ', '⭐ ' || rating, '(' || review_count || ' reviews)') AS rating_line,
    price AS price_line,
    concat_ws(', ', address1, city) AS address_line
FROM {{mappable_listings}}
