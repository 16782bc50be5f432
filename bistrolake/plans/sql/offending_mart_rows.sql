-- One row per mart test and row that breaks it, with the value that some tests count.
WITH dimension AS MATERIALIZED {{build_dimension}},
hours AS MATERIALIZED {{build_opening_hours}},
offences (table_name, check_name, column_name, id, counted_value) AS (
    SELECT 'dimension', 'unique', 'id', id, id FROM dimension
    QUALIFY count(*) OVER (PARTITION BY id) > 1
    UNION ALL
    SELECT 'dimension', 'not_null', field, listing, NULL
    FROM (
        UNPIVOT (
            SELECT id AS listing, COLUMNS('^(id|rating|popularity_score|is_closed|city)$') IS NULL
            FROM dimension
        ) ON COLUMNS(* EXCLUDE listing) INTO NAME field VALUE is_missing
    )
    WHERE is_missing
    UNION ALL
    SELECT 'dimension', 'known_values', 'city', id, NULL
    FROM dimension ANTI JOIN known_cities USING (city) WHERE city IS NOT NULL
    UNION ALL
    SELECT 'hours', 'not_null', 'restaurant_id', NULL, NULL FROM hours WHERE restaurant_id IS NULL
    UNION ALL
    SELECT 'hours', 'not_null', 'day_of_week', restaurant_id, NULL
    FROM hours WHERE day_of_week IS NULL
    UNION ALL
    SELECT 'hours', 'foreign_key', 'restaurant_id', restaurant_id, NULL
    FROM hours WHERE restaurant_id NOT IN (SELECT id FROM dimension)
    UNION ALL
    SELECT 'hours', 'accepted_values', 'day_of_week', restaurant_id, day_of_week::VARCHAR
    FROM hours WHERE day_of_week NOT BETWEEN 0 AND 6
)
SELECT * FROM offences
