SELECT staged.* EXCLUDE (city), coalesce(canonical_city, city) AS city
FROM {{stage_listings}} AS staged
LEFT JOIN city_aliases ON raw_city = staged.city
