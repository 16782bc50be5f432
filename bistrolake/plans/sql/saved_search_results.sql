SELECT search_id, row_pos, id, name, city, popularity_score FROM {{ranked_matches}}
