WITH ${scores}
SELECT fact_id, score::FLOAT AS headline_sentiment_score, entry_id
FROM article_ids LEFT JOIN scores USING (article_id)
