SELECT * FROM {{mart_quality_tests}} WHERE check_name = 'foreign_key'
