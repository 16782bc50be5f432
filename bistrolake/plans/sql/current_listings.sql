SELECT
    *,
    {{score_of_row}} AS popularity_score,
    list_distinct({{titles_of_row}}) AS titles
FROM {{latest_per_key}}
WHERE NOT is_closed
