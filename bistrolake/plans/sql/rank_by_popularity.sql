SELECT row_number() OVER (ORDER BY popularity_score DESC NULLS LAST, id, city) - 1 AS row_pos, *
FROM {{result_table}}
