SELECT * FROM {{current_listings}} WHERE {{is_located}}
