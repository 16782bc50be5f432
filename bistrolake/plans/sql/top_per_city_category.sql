SELECT
    city,
    category,
    row_number() OVER (
        PARTITION BY city, category ORDER BY popularity_score DESC, id
    )::INT AS place,
    id, name, price, popularity_score,
    count(*) OVER (PARTITION BY city, category) AS n_competing
FROM (SELECT *, unnest(list_distinct(category_titles)) AS category FROM {{restaurants}})
WHERE city IS NOT NULL AND popularity_score IS NOT NULL
QUALIFY place <= 10
