WITH ${scores}, ${keywords}
SELECT kind, upper(value) AS subject, count(*) AS mentions,
       count(*) FILTER (major = 'Y') AS major_mentions,
       avg(score) AS avg_score, avg(score) FILTER (major = 'Y') AS major_avg_score
FROM keywords LEFT JOIN scores USING (article_id)
WHERE kind IN ('organizations', 'glocations', 'subject') AND value <> ''
GROUP BY ALL
