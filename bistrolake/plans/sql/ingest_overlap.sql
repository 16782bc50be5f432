SELECT run_id, n_fetched, n_distinct FROM {{run_overlap}} WHERE n_fetched > 0
