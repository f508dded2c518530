WITH ${state_mentions},
texts AS (
    SELECT article_id AS id, headline.main AS text,
           date_trunc('month', ${publication_date})::DATE AS month_start
    FROM articles
),
${model_scores}
SELECT state_name, month_start, count(*) AS mentions, avg(score) AS avg_score
FROM state_mentions JOIN texts ON id = article_id JOIN model_scores USING (id)
WHERE month_start IS NOT NULL
GROUP BY ALL
