SELECT * FROM {{build_opening_hours}} WHERE day_name = 'Monday'
