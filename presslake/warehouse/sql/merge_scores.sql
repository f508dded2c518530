WITH ${scores}
SELECT fact_id, ${publication_date} AS publication_date, word_count,
       score::FLOAT AS headline_sentiment_score
FROM article_ids LEFT JOIN articles USING (article_id) LEFT JOIN scores USING (article_id)
