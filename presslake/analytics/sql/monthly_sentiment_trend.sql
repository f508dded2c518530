WITH ${scores},
dated AS (
    SELECT date_trunc('month', ${publication_date})::DATE AS month_start, score
    FROM articles LEFT JOIN scores USING (article_id)
)
SELECT month_start, count(*) AS articles, count(score) AS scored_articles, avg(score) AS avg_score,
       (SELECT avg(score) FROM dated t
        WHERE t.month_start BETWEEN m.month_start - INTERVAL 11 MONTH AND m.month_start)
            AS trailing_avg_score
FROM dated m
WHERE month_start IS NOT NULL
GROUP BY month_start
