-- The category titles of a snapshot.
CASE WHEN json_valid(categories)
    THEN [item ->> 'title' FOR item IN json_extract(categories, '$[*]')]
    ELSE []
END
