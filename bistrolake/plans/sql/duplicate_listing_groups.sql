WITH RECURSIVE listings AS MATERIALIZED (SELECT id, review_count FROM {{current_listings}}),
links AS MATERIALIZED (
    SELECT unnest([id_a, id_b]) AS member, unnest([id_b, id_a]) AS partner
    FROM {{duplicate_listing_pairs}}
), reached (id, member) AS (
    SELECT id, id FROM listings
    UNION
    SELECT id, partner FROM reached JOIN links USING (member)
)
SELECT
    reached.id,
    min(member) AS group_id,
    count(*) AS group_size,
    first(member ORDER BY review_count DESC NULLS LAST, member) AS survivor_id
FROM reached JOIN listings ON listings.id = member
GROUP BY reached.id
