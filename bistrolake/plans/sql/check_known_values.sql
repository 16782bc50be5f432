SELECT * FROM {{mart_quality_tests}} WHERE check_name = 'known_values'
