${responses},
all_hits AS (
    SELECT *, nullif(string_split(doc ->> '$._id', '/')[-1], '') AS article_id,
           doc ->> '$.headline.main' AS headline,
           try_cast(doc ->> '$.word_count' AS BIGINT) AS word_count
    FROM (SELECT response_id, state_name, page_no, unnest(docs) AS doc,
                 (generate_subscripts(docs, 1) - 1)::INT AS position
          FROM responses)
),
hits AS (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY response_id, position) AS nth,
           count(*) OVER (PARTITION BY article_id) AS hits
    FROM all_hits
    WHERE article_id IS NOT NULL
),
first_hits AS (
    SELECT *, 999 + row_number() OVER (ORDER BY response_id, position) AS fact_id,
           doc ->> '$.pub_date' AS pub_date,
           json_extract(doc, '$.keywords[*]') AS keyword_list,
           json_extract(doc, '$.byline.person[*]') AS author_list
    FROM hits
    WHERE nth = 1
)
