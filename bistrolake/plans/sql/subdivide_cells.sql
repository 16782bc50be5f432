SELECT anchor_id, anchors.area_id, name, cell.latitude, cell.longitude, cell.radius_m, quadrant
FROM {{plan_search_cells}} AS cell JOIN anchors USING (anchor_id)
