SELECT periods.*
FROM {{hours_on_day}} AS periods, (VALUES (0, 68400)) AS moment (day, at_time)
WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND {{covers_listed_day}}
