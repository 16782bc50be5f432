-- Levenshtein distance in code points between a.text and b.text. DuckDB counts bytes, so each
-- character is first replaced by one byte: its position in the alphabet of the two texts.
levenshtein(
    array_to_string([
        chr(list_position(list_sort(list_distinct(split(a.text || b.text, ''))), letter))
        FOR letter IN split(a.text, '')
    ], ''),
    array_to_string([
        chr(list_position(list_sort(list_distinct(split(a.text || b.text, ''))), letter))
        FOR letter IN split(b.text, '')
    ], '')
)
