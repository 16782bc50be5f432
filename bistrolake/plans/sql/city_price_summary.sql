SELECT
    ['city_price', 'city', 'price', 'all'][grouping(city, price) + 1] AS grouped_by,
    city,
    price,
    count(*) AS n_restaurants,
    count(*) FILTER (list_contains(transactions, 'delivery')) AS n_delivering,
    avg(rating) AS avg_rating,
    median(popularity_score) AS median_popularity
FROM {{restaurants}}
GROUP BY CUBE (city, price)
