WITH RECURSIVE links AS (
    SELECT raw_city AS name, min(canonical_city) AS link
    FROM city_aliases
    WHERE canonical_city != raw_city
    GROUP BY ALL
), walks AS (
    SELECT DISTINCT raw_city, raw_city AS name, []::VARCHAR[] AS passed FROM city_aliases
    UNION ALL
    SELECT raw_city, link, passed || [name]
    FROM walks JOIN links USING (name)
    WHERE NOT list_contains(passed, name)
), ends AS (
    SELECT raw_city, name AS final_city, len(passed)::INT AS n_hops
    FROM walks ANTI JOIN links USING (name)
)
SELECT raw_city, final_city, n_hops, final_city IS NULL AS has_cycle, n_listings
FROM {{alias_usage}} LEFT JOIN ends USING (raw_city)
