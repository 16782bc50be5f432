WITH tests (table_name, check_name, column_name) AS (
    VALUES
        ('dimension', 'unique', 'id'),
        ('dimension', 'not_null', 'id'),
        ('dimension', 'not_null', 'rating'),
        ('dimension', 'not_null', 'popularity_score'),
        ('dimension', 'not_null', 'is_closed'),
        ('dimension', 'not_null', 'city'),
        ('dimension', 'known_values', 'city'),
        ('hours', 'not_null', 'restaurant_id'),
        ('hours', 'not_null', 'day_of_week'),
        ('hours', 'foreign_key', 'restaurant_id'),
        ('hours', 'accepted_values', 'day_of_week')
), counts AS (
    SELECT
        table_name, check_name, column_name,
        if(count(counted_value) > 0, count(DISTINCT counted_value), count(*)) AS n
    FROM {{offending_mart_rows}}
    GROUP BY ALL
)
SELECT
    tests.*,
    if(check_name = 'known_values', 'warn', 'error') AS severity,
    coalesce(n, 0)::DOUBLE AS observed,
    CASE WHEN observed = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM tests LEFT JOIN counts USING (table_name, check_name, column_name)
