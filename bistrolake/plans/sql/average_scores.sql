SELECT avg(rating) AS avg_rating, avg(popularity_score) AS avg_popularity FROM {{build_dimension}}
