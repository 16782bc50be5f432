WITH grown AS MATERIALIZED {{grown_history}},
merged AS (
    WITH raw_listings AS (SELECT * FROM grown)
    SELECT listed.*, newest.run_id IS NOT NULL AS is_fresh
    FROM {{restaurants}} AS listed JOIN {{latest_per_key}} AS newest USING (id)
)
SELECT
    loaded.id,
    CASE
        WHEN published.id IS NULL AND merged.id IS NOT NULL THEN 'insert'
        WHEN published.id IS NOT NULL AND merged.id IS NULL THEN 'delete'
        WHEN is_fresh THEN 'update'
        ELSE 'ignore'
    END AS action,
    merged.name, merged.city, merged.rating, merged.popularity_score, merged.ingestion_timestamp
FROM (SELECT DISTINCT id FROM grown WHERE run_id IS NOT NULL) AS loaded
LEFT JOIN {{restaurants}} AS published ON published.id = loaded.id
LEFT JOIN merged ON merged.id = loaded.id
