SELECT row_number() OVER (ORDER BY popularity_score DESC NULLS LAST, id, city) - 1 AS row_pos, *
FROM {{result_table}}
WHERE city IN ('Quorvby Bay', 'West Velmica')
    AND list_has_any(category_titles, ['Noodle Houses', 'Taprooms'])
    AND id IN (SELECT id FROM {{current_listings}} WHERE list_contains(transactions, 'delivery'))
    AND id IN (SELECT id FROM {{open_at_time}} WHERE at_time = 68400 AND is_open)
