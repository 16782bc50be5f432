SELECT
    given,
    CASE WHEN regexp_full_match(given, '([01]\d|2[0-3])[0-5]\d')
        THEN given[:2]::INT * 3600 + given[3:]::INT * 60
    END AS result,
    count(*) AS n_rows
FROM (
    SELECT unnest(flatten([[entry.start, entry.end] FOR entry IN open])) AS given
    FROM {{explode_hour_blocks}}
)
GROUP BY given
