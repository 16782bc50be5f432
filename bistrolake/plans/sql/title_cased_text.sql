-- The column named text, with a capital at the start of each word and nowhere else.
CASE WHEN text = '' THEN text ELSE array_to_string([
    CASE WHEN i = 1 OR contains(' (/.,&-', text[i - 1]) THEN upper(text[i]) ELSE lower(text[i]) END
    FOR i IN range(1, length(text) + 1)
], '') END
