SELECT * FROM {{build_dimension}} WHERE city IN ('Quorvby Bay', 'West Velmica')
