SELECT * FROM raw_listings WHERE id IS NOT NULL
