SELECT
    run_id,
    count(page_pos) AS n_rows,
    count(page_pos) - count(id) AS n_missing_id,
    count(*) FILTER ((listing ->> 'rating')::DOUBLE NOT BETWEEN 0 AND 5) AS n_invalid_rating,
    100 * n_invalid_rating / greatest(n_rows, 1) AS invalid_percent,
    if(n_rows > 0 AND n_missing_id + n_invalid_rating = 0, 'pass', 'fail') AS status
FROM (SELECT DISTINCT run_id FROM search_pages) LEFT JOIN {{kept_listings}} USING (run_id)
GROUP BY run_id
