-- The raw columns of the payload named listing, as a struct.
struct_pack(
    id := listing ->> 'id',
    name := listing ->> 'name',
    rating := (listing ->> 'rating')::DOUBLE,
    review_count := (listing ->> 'review_count')::BIGINT,
    price := listing ->> 'price',
    categories := coalesce(listing ->> 'categories', '[]'),
    latitude := (listing ->> '$.coordinates.latitude')::DOUBLE,
    longitude := (listing ->> '$.coordinates.longitude')::DOUBLE,
    ingestion_timestamp := fetched_at,
    is_closed := (listing ->> 'is_closed')::BOOLEAN,
    address1 := listing ->> '$.location.address1',
    address2 := listing ->> '$.location.address2',
    address3 := listing ->> '$.location.address3',
    city := listing ->> '$.location.city',
    zip_code := listing ->> '$.location.zip_code',
    state := listing ->> '$.location.state',
    country := listing ->> '$.location.country',
    transactions := listing ->> '$.transactions[*]',
    business_hours := coalesce(listing ->> 'business_hours', '[]')
)
