SELECT * FROM {{build_dimension}} WHERE id IN (SELECT restaurant_id FROM {{period_covers}})
