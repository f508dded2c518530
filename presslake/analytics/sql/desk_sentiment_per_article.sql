WITH ${scores}, documents AS (FROM articles), ${nearest_names}
SELECT matched_name AS news_desk, count(*) AS articles, count(score) AS scored_articles,
       avg(score) AS avg_score
FROM documents LEFT JOIN scores USING (article_id)
JOIN nearest_names ON field = 'news_desk' AND raw_value = documents.news_desk
GROUP BY matched_name
