SELECT * FROM {{raw_quality_scan}} WHERE check_name = 'row_count'
