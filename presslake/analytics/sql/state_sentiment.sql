WITH ${scores}, ${state_mentions}
SELECT state_name, continental, count(*) AS mentions, count(score) AS scored_mentions,
       avg(score) AS avg_score
FROM state_mentions LEFT JOIN scores USING (article_id)
GROUP BY ALL
