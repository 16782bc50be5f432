WITH cleaned AS MATERIALIZED (SELECT given, result AS text, n_rows FROM {{clean_place_name}})
SELECT given AS city_raw, {{title_cased_text}} AS city, n_rows FROM cleaned WHERE given IS NOT NULL
