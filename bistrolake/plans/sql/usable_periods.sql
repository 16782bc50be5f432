SELECT * REPLACE (coalesce(is_overnight, false) AS is_overnight)
FROM {{period_fields}}
WHERE day_of_week BETWEEN 0 AND 6 AND start_time IS NOT NULL AND end_time IS NOT NULL
