-- The opening periods of each listing in business, once per id.
WITH entries AS (
    SELECT id, unnest(json_extract(business_hours, '$[*].open[*]')) AS entry
    FROM {{current_listings}}
    WHERE json_valid(business_hours)
), fields AS (
    SELECT
        id,
        entry ->> 'day' AS day,
        lower(entry ->> 'is_overnight') AS flag,
        [
            CASE WHEN regexp_full_match(clock, '([01]\d|2[0-3])[0-5]\d')
                THEN clock[:2]::INT * 3600 + clock[3:]::INT * 60
            END
            FOR clock IN [entry ->> 'start', entry ->> 'end']
        ] AS times
    FROM entries
)
SELECT
    id,
    CASE WHEN regexp_full_match(day, '-?\d+') THEN try_cast(day AS BIGINT) END AS day_of_week,
    times[1] AS start_time,
    times[2] AS end_time,
    CASE flag WHEN 'true' THEN true WHEN 'false' THEN false END AS is_overnight
FROM fields
