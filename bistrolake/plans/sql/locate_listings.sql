SELECT DISTINCT request_id, listing_id, id IS NOT NULL AS found, name, city, latitude, longitude
FROM locate_requests LEFT JOIN {{restaurants}} ON id = listing_id
