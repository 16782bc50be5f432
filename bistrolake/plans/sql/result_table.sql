SELECT
    id, name, city, category_titles,
    [{{transaction_label}} FOR code IN transactions] AS transactions,
    price, rating, review_count, popularity_score, zip_code
FROM {{build_dimension}}
