WITH texts AS (
    SELECT headline_id AS id, headline_text AS text, label FROM labelled_headlines
    WHERE label IN (0, 1)
),
${model_scores}
SELECT count(*) AS headlines,
       count(*) FILTER (label = 1 AND score > 0.5) AS true_positives,
       count(*) FILTER (label = 0 AND score > 0.5) AS false_positives,
       count(*) FILTER (label = 0 AND score <= 0.5) AS true_negatives,
       count(*) FILTER (label = 1 AND score <= 0.5) AS false_negatives,
       (true_positives + true_negatives) / nullif(headlines, 0) AS accuracy,
       avg(-ln(CASE label WHEN 1 THEN p ELSE 1 - p END)) AS loss
FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM texts JOIN model_scores USING (id))
