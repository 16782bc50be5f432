SELECT
    table_name, check_name, column_name, id,
    if(check_name = 'known_values', 'warn', 'error') AS severity,
    count(*) AS n_rows
FROM {{offending_mart_rows}}
GROUP BY ALL
