-- The letters and digits of a name, in lower case.
regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g')
