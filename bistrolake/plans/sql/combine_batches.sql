SELECT * EXCLUDE (run_id, fetch_order) FROM {{grown_history}}
