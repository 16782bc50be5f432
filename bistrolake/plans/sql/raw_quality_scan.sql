WITH observations (check_name, column_name, observed) AS (
    SELECT 'row_count', '*', count(*)::DOUBLE FROM raw_listings
    UNION ALL
    SELECT 'missing_count', 'id', count(*) - count(id) FROM raw_listings
    UNION ALL
    SELECT
        'invalid_percent', 'rating',
        100 * count(*) FILTER (rating < 0 OR rating > 5 OR isnan(rating)) / greatest(count(*), 1)
    FROM raw_listings
)
SELECT
    'raw' AS table_name, check_name, column_name, 'error' AS severity, observed,
    if((observed > 0) = (check_name = 'row_count'), 'pass', 'fail') AS status
FROM observations
