SELECT
    response_id, page_pos, run_id, fetched_at,
    id, name, rating, review_count, price, is_closed, latitude, longitude, city,
    from_json(listing -> '$.location.display_address', '["VARCHAR"]') AS display_address,
    from_json(listing -> 'transactions', '["VARCHAR"]') AS transactions,
    from_json(listing -> 'categories', '[{"alias": "VARCHAR", "title": "VARCHAR"}]') AS categories,
    listing ->> 'url' AS url,
    listing ->> 'phone' AS phone,
    (listing ->> 'distance')::DOUBLE AS distance
FROM (SELECT *, unnest({{flat_listing}}) FROM {{served_listings}})
