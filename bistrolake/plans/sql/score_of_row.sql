-- The popularity score of a snapshot.
CASE WHEN isfinite(rating) AND review_count >= 0
    THEN round(rating * ln(review_count::DOUBLE + 1), 3)
END
