SELECT text AS given, {{title_cased_text}} AS result, n_rows
FROM (SELECT city AS text, count(*) AS n_rows FROM raw_listings GROUP BY ALL)
