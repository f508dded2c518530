regexp_extract_all(lower(text), '[\p{L}\p{N}]+')
