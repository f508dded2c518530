WITH ${scores}, ${state_mentions},
together AS (
    SELECT DISTINCT article_id, state_name, kind, upper(value) AS subject
    FROM state_mentions JOIN keywords USING (article_id)
    WHERE kind IN ('persons', 'organizations', 'subject') AND value <> ''
)
SELECT state_name, kind,
       (row_number() OVER (PARTITION BY state_name, kind ORDER BY count(*) DESC, subject))::INT
           AS position,
       subject, count(*) AS articles, avg(score) AS avg_score
FROM together LEFT JOIN scores USING (article_id)
GROUP BY state_name, kind, subject
QUALIFY position <= 5
