SELECT * FROM {{restaurants}}
WHERE id = (
    SELECT listing_id FROM locate_requests
    WHERE listing_id IN (SELECT id FROM {{current_listings}})
    GROUP BY listing_id
    ORDER BY count(DISTINCT request_id) DESC, listing_id
    LIMIT 1
)
