SELECT * FROM {{build_dimension}}
