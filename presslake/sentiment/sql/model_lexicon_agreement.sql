WITH texts AS (SELECT article_id AS id, headline.main AS text FROM articles
      WHERE headline.main IS NOT NULL),
${model_scores}, ${lexicon_scores}
SELECT sign(lexicon_score)::INT AS lexicon_sign, (score > 0.5)::INT AS predicted,
       count(*) AS articles, avg(score) AS avg_score
FROM lexicon_scores JOIN model_scores USING (id)
GROUP BY ALL
