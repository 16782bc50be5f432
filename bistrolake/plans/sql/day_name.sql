SELECT day_of_week AS given, day_name AS result, count(*) AS n_rows
FROM {{build_opening_hours}}
GROUP BY ALL
