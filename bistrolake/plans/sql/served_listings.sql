-- Every listing of a distinct, readable response with status 200.
SELECT
    response_id, run_id, fetched_at,
    unnest(range(len(listings)))::INT AS page_pos,
    unnest(listings) AS listing
FROM (
    SELECT DISTINCT ON (response_id) *, json_extract(body, '$.businesses[*]') AS listings
    FROM search_pages
    WHERE http_status = 200 AND json_valid(body)
)
