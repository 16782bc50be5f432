WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY title) AS n
    FROM (SELECT id, unnest(titles) AS title FROM {{current_listings}})
)
SELECT
    a.title AS category_a,
    b.title AS category_b,
    count(*) AS n_both,
    a.n AS n_a,
    b.n AS n_b,
    count(*) * (SELECT count(DISTINCT id) FROM tagged) / (a.n * b.n) AS lift
FROM tagged AS a JOIN tagged AS b ON a.id = b.id AND a.title < b.title
GROUP BY a.title, b.title, a.n, b.n
