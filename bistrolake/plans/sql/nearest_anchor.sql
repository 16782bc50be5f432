SELECT id, anchor_id, anchor_name, distance_m, is_inside
FROM {{anchor_distances}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_m, anchor_id) = 1
