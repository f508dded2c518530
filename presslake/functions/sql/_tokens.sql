regexp_extract_all(
    regexp_replace(lower(coalesce(text, '')), '[[:punct:]]', '', 'g'), '[^ \t\n\v\f\r]+')
