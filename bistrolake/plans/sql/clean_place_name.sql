WITH spellings AS (
    SELECT city AS given, count(*) AS n_rows FROM raw_listings GROUP BY ALL
), steps AS (
    SELECT
        *,
        regexp_replace(given, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS trimmed,
        regexp_replace(trimmed, '\s*\([^)]*\)$', '') AS no_note,
        regexp_replace(no_note, ',\s*$', '') AS no_comma,
        regexp_replace(no_comma, '\s+[cC][aA]$', '') AS no_state,
        regexp_replace(no_state, '\s+', ' ', 'g') AS spaced
    FROM spellings
)
SELECT given, regexp_replace(spaced, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS result, n_rows
FROM steps
