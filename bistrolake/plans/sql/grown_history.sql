-- The raw history once the response log has been loaded.
SELECT * FROM raw_listings
UNION ALL BY NAME
SELECT * FROM {{load_raw_listings}}
