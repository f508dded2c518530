WITH ${scores},
signed AS (
    SELECT DISTINCT article_id, ${publication_date} AS day,
           concat_ws(' ', nullif(upper(person.firstname), ''), nullif(upper(person.middlename), ''),
                     nullif(upper(person.lastname), ''), nullif(person.qualifier, '')) AS author
    FROM (SELECT article_id, pub_date, unnest(byline.person) AS person FROM articles)
)
SELECT author, count(*) AS articles, min(day) AS first_date, max(day) AS last_date,
       avg(score) AS avg_score
FROM signed LEFT JOIN scores USING (article_id)
WHERE author <> ''
GROUP BY ALL
