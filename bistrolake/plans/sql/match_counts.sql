SELECT count(*) AS n_matches, (SELECT count(*) FROM {{build_dimension}}) AS n_total
FROM {{filter_categories}}
