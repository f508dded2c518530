WITH texts AS (SELECT article_id AS id, headline.main AS text FROM articles), ${model_scores},
    ${scores}
SELECT id AS article_id,
       CASE WHEN old.score IS NULL THEN 'inserted'
            WHEN scored_headline IS DISTINCT FROM text THEN 'updated' ELSE 'kept' END AS action,
       CASE WHEN action = 'kept' THEN old.score ELSE round(fresh.score, 5) END AS score
FROM texts JOIN model_scores fresh USING (id) LEFT JOIN scores old ON old.article_id = id
