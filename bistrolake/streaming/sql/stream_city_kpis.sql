SELECT
    city,
    count(*) AS n_restaurants,
    avg(rating) AS avg_rating,
    avg(popularity_score) AS avg_popularity
FROM {{build_dimension}}
GROUP BY city
