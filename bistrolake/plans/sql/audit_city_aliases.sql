SELECT
    raw_city,
    count(*) AS n_rows,
    count(DISTINCT canonical_city) AS n_targets,
    count(*) FILTER (
        canonical_city != raw_city AND canonical_city IN (SELECT raw_city FROM city_aliases)
    ) > 0 AS is_chained,
    count(canonical_city) FILTER (
        canonical_city NOT IN (SELECT city FROM known_cities WHERE city IS NOT NULL)
    ) > 0 AS has_unknown_target,
    n_listings,
    n_listings * (count(*) - 1) AS n_extra_rows
FROM city_aliases JOIN {{alias_usage}} USING (raw_city)
GROUP BY raw_city, n_listings
