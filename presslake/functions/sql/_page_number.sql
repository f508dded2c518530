CAST(CASE WHEN regexp_full_match(raw_page, ' *[0-9]+(\.[0-9]+)? *') THEN raw_page
          WHEN regexp_full_match(raw_page[:-2], ' *[0-9]+(\.[0-9]+)? *') THEN raw_page[:-2]
     END AS FLOAT)
