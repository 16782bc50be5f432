-- Each alias key with the staged listings that it applies to.
SELECT raw_city, count(id) AS n_listings
FROM (SELECT DISTINCT raw_city FROM city_aliases WHERE raw_city IS NOT NULL)
LEFT JOIN {{stage_listings}} ON city = raw_city
GROUP BY raw_city
