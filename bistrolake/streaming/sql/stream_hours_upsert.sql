SELECT * FROM {{build_opening_hours}}
