-- The dimension with one row per id.
SELECT * FROM {{build_dimension}} QUALIFY row_number() OVER (PARTITION BY id ORDER BY city) = 1
