WITH texts AS (SELECT article_id AS id, headline.main AS text FROM articles), ${model_scores}
SELECT id AS article_id, round(score, 5) AS score FROM model_scores
