SELECT run_id, anchor_id, quadrant, page_offset, response_id, len(listings)::INT AS n_listings
FROM {{final_attempts}} JOIN {{cell_yield}} USING (run_id, anchor_id, quadrant)
WHERE list_contains(range(0, 50 * n_pages, 50), page_offset)
