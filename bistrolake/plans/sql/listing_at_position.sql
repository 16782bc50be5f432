SELECT * FROM {{rank_by_popularity}} WHERE row_pos = 0
