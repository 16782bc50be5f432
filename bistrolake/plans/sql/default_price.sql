SELECT price AS given, coalesce(price, 'Unknown') AS result, count(*) AS n_rows
FROM raw_listings
GROUP BY price
