SELECT * FROM {{stage_listings}} WHERE is_closed = false
