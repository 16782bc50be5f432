SELECT id, rating, review_count, popularity_score FROM {{current_listings}}
