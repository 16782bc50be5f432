SELECT id AS restaurant_id, day_of_week, day_name, start_time, end_time, is_overnight
FROM {{build_dimension}}
JOIN {{period_fields}} USING (id)
LEFT JOIN {{weekdays}} ON day = day_of_week
