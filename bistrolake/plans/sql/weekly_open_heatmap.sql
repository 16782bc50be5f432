SELECT
    city,
    day AS day_of_week,
    hour_of_day,
    count(open_then.id) AS n_open,
    count(open_then.id) / count(*) AS open_share
FROM {{restaurants}}
CROSS JOIN {{hours_of_week}}
LEFT JOIN {{open_hours}} AS open_then USING (id, day, hour_of_day)
WHERE city IS NOT NULL
GROUP BY ALL
