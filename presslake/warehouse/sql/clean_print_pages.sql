SELECT raw_page, ${page_number} AS print_page,
       CASE WHEN regexp_full_match(raw_page, ' *[0-9]+(\.[0-9]+)? *') THEN 'number'
            WHEN print_page IS NOT NULL THEN 'suffix'
            WHEN raw_page = '' THEN 'empty' ELSE 'unreadable' END AS outcome,
       articles
FROM (SELECT print_page AS raw_page, count(*) AS articles FROM articles GROUP BY ALL)
WHERE raw_page IS NOT NULL
