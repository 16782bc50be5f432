SELECT
    to_timestamp((floor(epoch(fetched_at) / 300) - steps_back) * 300) AS window_start,
    count(*) AS n_responses,
    count(*) FILTER (http_status = 200) AS n_ok,
    count(*) FILTER (http_status = 400) AS n_refused,
    count(*) FILTER (http_status = 429) AS n_throttled,
    count(*) FILTER (http_status IS NULL OR http_status NOT IN (200, 400, 429)) AS n_failed,
    count(*) FILTER (attempt > 1) AS n_retries
FROM (SELECT DISTINCT * FROM search_pages), range(2) AS windows (steps_back)
GROUP BY window_start
