SELECT
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_rows,
    count(*) - count(listing ->> 'id') AS n_missing_id,
    count(*) FILTER ((listing ->> 'rating')::DOUBLE NOT BETWEEN 0 AND 5) AS n_invalid_rating,
    100 * n_invalid_rating / n_rows AS invalid_percent,
    if(n_missing_id + n_invalid_rating = 0, 'pass', 'fail') AS status
FROM {{served_listings}}
GROUP BY hour_start
