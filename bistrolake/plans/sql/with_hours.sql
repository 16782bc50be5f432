SELECT id, business_hours FROM {{build_dimension}} WHERE business_hours != '[]'
