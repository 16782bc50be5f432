WITH grown AS MATERIALIZED {{grown_history}}
SELECT * FROM (
    WITH raw_listings AS (SELECT * FROM grown), gate AS {{raw_quality_scan}}
    SELECT * FROM gate
    UNION ALL
    SELECT * FROM {{mart_quality_tests}} WHERE 'fail' NOT IN (SELECT status FROM gate)
)
