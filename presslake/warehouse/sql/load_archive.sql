WITH ${keywords},
counts AS (
    SELECT article_id, count(*) FILTER (kind = 'persons') AS people,
           count(*) FILTER (kind IN ('organizations', 'glocations', 'subject')) AS others
    FROM keywords GROUP BY ALL
)
SELECT 999 + row_number() OVER (ORDER BY pub_date NULLS FIRST, article_id) AS fact_id,
       article_id, ${publication_date} AS publication_date,
       least(coalesce(len(byline.person), 0), 999)::INT AS author_rows,
       least(coalesce(people, 0), 999)::INT AS people_rows,
       least(coalesce(others, 0), 999)::INT AS other_rows
FROM articles LEFT JOIN counts USING (article_id)
