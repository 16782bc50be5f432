WITH RECURSIVE cells AS MATERIALIZED (
    SELECT run_id, anchor_id, quadrant, list_distinct(list(id)) AS ids
    FROM {{kept_listings}}
    GROUP BY ALL
), picks (run_id, pick_no, anchor_id, quadrant, covered, n_added) AS (
    SELECT DISTINCT run_id, 0, 0::BIGINT, 0, []::VARCHAR[], 0::BIGINT FROM cells
    UNION ALL
    SELECT
        run_id, pick_no + 1, cells.anchor_id, cells.quadrant,
        list_distinct(covered || ids) AS grown,
        len(grown) - len(covered) AS gain
    FROM picks JOIN cells USING (run_id)
    WHERE gain > 0
    QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY gain DESC, cells.anchor_id, cells.quadrant
    ) = 1
)
SELECT run_id, pick_no, anchor_id, quadrant, n_added, len(covered) AS n_covered
FROM picks
WHERE pick_no > 0
