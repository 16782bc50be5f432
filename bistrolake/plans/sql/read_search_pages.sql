SELECT DISTINCT
    response_id,
    run_id,
    CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
        THEN len(json_extract(body, '$.businesses[*]'))::INT
    END AS n_listings
FROM search_pages
WHERE http_status = 200
