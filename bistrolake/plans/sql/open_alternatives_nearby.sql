WITH periods AS MATERIALIZED {{usable_periods}},
asked AS (
    SELECT DISTINCT
        request_id,
        listing_id,
        isodow(moment) - 1 AS day,
        hour(moment) * 3600 + minute(moment) * 60 AS at_time
    FROM (SELECT *, timezone('UTC', requested_at) AS moment FROM locate_requests)
), options AS (
    SELECT request_id, day, at_time, other_id, distance_m
    FROM (SELECT * FROM asked ANTI JOIN periods ON id = listing_id AND {{covers_carried}})
    JOIN {{neighbours}} ON id = listing_id AND distance_m <= 500
)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY popularity_score DESC NULLS LAST, id
    )::INT AS place,
    id, popularity_score, distance_m
FROM (SELECT * FROM options SEMI JOIN periods ON id = other_id AND {{covers_carried}})
JOIN {{located_listings}} ON id = other_id
QUALIFY place <= 3
