-- Lists every open minute. A stretch starts after a shut minute and ends before the next one.
WITH minutes AS MATERIALIZED (
    SELECT DISTINCT
        id,
        unnest(range(
            day_of_week * 1440 + start_time // 60,
            (day_of_week + is_overnight::INT) * 1440 + end_time // 60
        )) % 10080 AS minute
    FROM {{usable_periods}}
), starts AS (
    SELECT id, minute FROM minutes EXCEPT SELECT id, (minute + 1) % 10080 FROM minutes
), ends AS (
    SELECT id, (minute + 1) % 10080 AS minute FROM minutes EXCEPT SELECT id, minute FROM minutes
), stretches AS (
    SELECT id, min((ends.minute - starts.minute + 10080) % 10080) AS length
    FROM starts JOIN ends USING (id)
    GROUP BY id, starts.minute
)
SELECT
    id,
    open_minutes,
    count(*)::INT AS n_stretches,
    coalesce(max(length), 10080)::INT AS longest_minutes
FROM (SELECT id, count(*)::INT AS open_minutes FROM minutes GROUP BY id)
LEFT JOIN stretches USING (id)
GROUP BY ALL
