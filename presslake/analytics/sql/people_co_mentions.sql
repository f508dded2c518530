WITH ${scores}, ${keywords},
listed AS (
    SELECT DISTINCT article_id, upper(value) AS person FROM keywords
    WHERE kind = 'persons' AND value <> ''
)
SELECT a.person AS person_a, b.person AS person_b, count(*) AS articles, avg(score) AS avg_score
FROM listed a JOIN listed b USING (article_id) LEFT JOIN scores USING (article_id)
WHERE a.person < b.person
GROUP BY ALL
HAVING count(*) >= 2
