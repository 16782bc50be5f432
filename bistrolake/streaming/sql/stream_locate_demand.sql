SELECT
    timezone('UTC', requested_at)::DATE AS request_date,
    id IS NOT NULL AS found,
    city,
    count(DISTINCT request_id) AS n_requests,
    count(DISTINCT listing_id) AS n_listings
FROM locate_requests LEFT JOIN {{restaurants}} ON id = listing_id
GROUP BY ALL
