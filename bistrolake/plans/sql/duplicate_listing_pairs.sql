WITH names AS MATERIALIZED (
    SELECT id, {{folded_name}} AS text FROM {{located_listings}} WHERE text != ''
), near AS MATERIALIZED (
    SELECT * FROM {{neighbours}} WHERE id < other_id AND distance_m <= 100
), compared AS MATERIALIZED (
    SELECT a.id AS id_a, b.id AS id_b, distance_m, {{edits_a_b}}::INT AS edit_distance
    FROM near JOIN names AS a ON a.id = near.id JOIN names AS b ON b.id = other_id
    WHERE abs(length(a.text) - length(b.text)) <= 2
)
SELECT * FROM compared WHERE edit_distance <= 2
