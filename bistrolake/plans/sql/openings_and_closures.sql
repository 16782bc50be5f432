WITH seen AS MATERIALIZED (
    SELECT id, quarter_start, city AS city_raw, is_closed
    FROM {{quarter_rows}}
    WHERE quarter_start IS NOT NULL
), compared AS (
    SELECT
        seen.*,
        count(earlier.id) AS n_earlier,
        arg_max(earlier.is_closed, earlier.quarter_start) AS was_closed
    FROM seen
    LEFT JOIN seen AS earlier ON earlier.id = seen.id AND earlier.quarter_start < seen.quarter_start
    GROUP BY ALL
)
SELECT
    quarter_start,
    city,
    count(*) AS n_seen,
    count(*) FILTER (n_earlier = 0) AS n_new,
    count(*) FILTER (is_closed AND NOT was_closed) AS n_closed,
    count(*) FILTER (NOT is_closed AND was_closed) AS n_reopened
FROM compared LEFT JOIN {{clean_city_names}} USING (city_raw)
GROUP BY ALL
