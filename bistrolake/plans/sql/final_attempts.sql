-- The last response for each cell and offset. Its listings are null unless it can be read.
SELECT
    *,
    CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
        THEN json_extract(body, '$.businesses[*]')
    END AS listings
FROM search_pages
QUALIFY row_number() OVER (
    PARTITION BY run_id, anchor_id, quadrant, page_offset ORDER BY response_id DESC
) = 1
