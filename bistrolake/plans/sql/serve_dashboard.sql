WITH grown AS MATERIALIZED {{grown_history}},
gate AS MATERIALIZED (WITH raw_listings AS (SELECT * FROM grown) SELECT * FROM {{raw_quality_scan}})
SELECT * FROM (
    WITH raw_listings AS (
        SELECT * FROM grown WHERE run_id IS NULL OR 'fail' NOT IN (SELECT status FROM gate)
    )
    SELECT
        search_id,
        count(id) AS n_matches,
        (SELECT count(*) FROM {{build_dimension}}) AS n_total,
        avg(rating) AS avg_rating,
        avg(popularity_score) AS avg_popularity,
        count(DISTINCT city) AS n_cities,
        min(id) FILTER (row_pos = 0) AS top_id,
        max(ingestion_timestamp) AS newest_at,
        count(*) FILTER (NOT isnan(latitude) AND NOT isnan(longitude)) AS n_markers,
        min(id) FILTER (row_pos = selected_row) AS selected_id,
        min(latitude) FILTER (row_pos = selected_row) AS latitude,
        min(longitude) FILTER (row_pos = selected_row) AS longitude,
        (SELECT count(*) FROM {{facet_options}}) AS n_choices
    FROM saved_searches LEFT JOIN {{ranked_matches}} USING (search_id)
    GROUP BY search_id
)
