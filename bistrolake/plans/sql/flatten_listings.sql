SELECT response_id, page_pos, unnest({{flat_listing}}) FROM {{served_listings}}
