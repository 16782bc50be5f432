SELECT
    id,
    at_time,
    bool_or({{covers_listed_day}}) AS is_open,
    bool_or({{covers_carried}}) AS is_open_carried
FROM {{usable_periods}}, (VALUES (0, 3600), (0, 68400)) AS moments (day, at_time)
GROUP BY id, at_time
HAVING is_open OR is_open_carried
