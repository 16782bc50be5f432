WITH cells AS (
    SELECT run_id, anchor_id, quadrant, list_distinct(list(id)) AS ids
    FROM {{kept_listings}}
    GROUP BY ALL
)
SELECT
    run_id,
    a.anchor_id AS anchor_a, a.quadrant AS quadrant_a,
    b.anchor_id AS anchor_b, b.quadrant AS quadrant_b,
    len(list_intersect(a.ids, b.ids)) AS n_shared,
    n_shared / len(list_distinct(a.ids || b.ids)) AS jaccard
FROM cells AS a JOIN cells AS b USING (run_id)
WHERE (a.anchor_id, a.quadrant) < (b.anchor_id, b.quadrant) AND n_shared > 0
