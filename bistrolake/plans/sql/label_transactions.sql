SELECT given, [{{transaction_label}} FOR code IN given] AS result, n_rows
FROM (SELECT transactions AS given, count(*) AS n_rows FROM raw_listings GROUP BY ALL)
