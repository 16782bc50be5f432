SELECT run_id, anchor_id, quadrant, cap_in_force FROM {{cell_yield}}
