SELECT categories AS given, {{titles_of_row}} AS result, n_rows
FROM (SELECT categories, count(*) AS n_rows FROM raw_listings GROUP BY ALL)
