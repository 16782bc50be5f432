WITH names AS (
    SELECT text, list_distinct([text[i:i + 2] FOR i IN range(1, length(text) - 1)]) AS grams
    FROM (SELECT DISTINCT {{folded_name}} AS text FROM {{current_listings}})
), occurrences AS MATERIALIZED (
    SELECT text, len(grams) AS n, unnest(grams) AS gram FROM names
)
SELECT a.text AS name_a, b.text AS name_b, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM occurrences AS a JOIN occurrences AS b ON a.gram = b.gram AND a.text < b.text
GROUP BY a.text, b.text, a.n, b.n
HAVING jaccard >= 0.8
