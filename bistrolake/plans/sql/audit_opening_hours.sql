WITH stated AS (
    SELECT id, count(*) AS n_periods FROM {{period_fields}} GROUP BY id
), readable AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER () AS period_no,
        is_overnight = (end_time > start_time) AS is_misflagged,
        day_of_week * 86400 + start_time AS opens,
        (day_of_week + is_overnight::INT) * 86400 + end_time AS closes
    FROM (SELECT *, count(*) AS n FROM {{usable_periods}} GROUP BY ALL)
), overlapping AS (
    SELECT DISTINCT id, a.period_no, b.period_no
    FROM readable AS a JOIN readable AS b USING (id), unnest([-604800, 0, 604800]) AS weeks (shift)
    WHERE a.period_no < b.period_no AND NOT a.is_misflagged AND NOT b.is_misflagged
        AND greatest(a.opens, b.opens + shift) < least(a.closes, b.closes + shift)
), audited AS (
    SELECT
        id,
        n_periods,
        (n_periods - coalesce(sum(n), 0))::BIGINT AS n_unreadable,
        coalesce(sum(n - 1), 0)::BIGINT AS n_repeated,
        count(*) FILTER (is_misflagged) AS n_misflagged,
        (SELECT count(*) FROM overlapping WHERE overlapping.id = stated.id) AS n_overlaps
    FROM stated LEFT JOIN readable USING (id)
    GROUP BY id, n_periods
)
SELECT * FROM audited WHERE greatest(n_unreadable, n_repeated, n_misflagged, n_overlaps) > 0
