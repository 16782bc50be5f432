SELECT count(DISTINCT city) AS n_cities FROM {{build_dimension}}
