WITH scored AS (
    SELECT *, {{score_of_row}} AS score FROM {{quarter_rows}}
), gains AS (
    SELECT
        later.quarter_start, later.id, later.name,
        earlier.score AS previous_score,
        later.score AS popularity_score,
        round(later.score - earlier.score, 3) AS score_gain,
        later.review_count - earlier.review_count AS new_reviews
    FROM scored AS later
    JOIN scored AS earlier
        ON earlier.id = later.id AND earlier.quarter_start + INTERVAL 3 MONTH = later.quarter_start
    WHERE NOT later.is_closed AND score_gain > 0
)
SELECT
    quarter_start,
    row_number() OVER (PARTITION BY quarter_start ORDER BY score_gain DESC, id)::INT AS place,
    * EXCLUDE (quarter_start)
FROM gains
QUALIFY place <= 100
