WITH texts AS (SELECT article_id AS id, headline.main AS text FROM articles), ${model_scores}
SELECT fact_id, article_id, round(score, 5)::FLOAT AS headline_sentiment_score
FROM article_ids LEFT JOIN model_scores ON id = article_id
