SELECT search.search_id, selected_row, row_pos IS NOT NULL AS found, id, name, latitude, longitude
FROM saved_searches AS search
LEFT JOIN {{ranked_matches}} AS ranked
    ON ranked.search_id = search.search_id AND row_pos = selected_row
WHERE selected_row IS NOT NULL
