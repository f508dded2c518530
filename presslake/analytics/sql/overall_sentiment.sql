WITH ${scores}
SELECT count(*) AS articles, count(score) AS scored_articles, avg(score) AS avg_score
FROM articles LEFT JOIN scores USING (article_id)
