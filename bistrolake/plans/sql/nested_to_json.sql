SELECT field, json, count(*) AS n_rows
FROM {{flatten_listings}} UNPIVOT (json FOR field IN (categories, business_hours))
GROUP BY ALL
