SELECT response_id, page_pos, id, ingestion_timestamp FROM {{flatten_listings}}
