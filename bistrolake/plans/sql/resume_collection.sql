WITH logged AS MATERIALIZED (
    SELECT * FROM {{cell_yield}}
    QUALIFY bool_or(outcome IN ('error', 'missing')) OVER (PARTITION BY run_id)
), planned AS (
    SELECT run_id, anchor_id, quadrant FROM logged
    UNION
    SELECT run_id, sibling.anchor_id, unnest([0, 1, 2, 3])
    FROM logged JOIN anchors USING (anchor_id) JOIN anchors AS sibling USING (area_id)
), progress AS (
    SELECT
        planned.*,
        coalesce(outcome, 'not_started') AS reason,
        50 * coalesce(n_pages, 0) AS next_offset,
        least(950, (
            SELECT min(found_cap) FROM logged AS earlier
            WHERE earlier.run_id = planned.run_id
                AND (earlier.anchor_id, earlier.quadrant) < (planned.anchor_id, planned.quadrant)
        )) AS max_offset
    FROM planned LEFT JOIN logged USING (run_id, anchor_id, quadrant)
)
SELECT * FROM progress
WHERE reason IN ('error', 'missing', 'not_started') AND next_offset <= max_offset
