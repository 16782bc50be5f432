SELECT * FROM {{build_dimension}} WHERE NOT isnan(latitude) AND NOT isnan(longitude)
