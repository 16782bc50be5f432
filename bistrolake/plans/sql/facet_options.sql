SELECT
    facet,
    code AS facet_value,
    if(facet = 'transaction', {{transaction_label}}, code) AS label,
    row_number() OVER (PARTITION BY facet ORDER BY code) - 1 AS sort_pos
FROM (SELECT DISTINCT facet, facet_value AS code FROM {{facet_values}})
