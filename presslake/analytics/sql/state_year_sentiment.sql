WITH ${scores}, ${state_mentions},
yearly AS (
    SELECT state_name, year(${publication_date})::INT AS publication_year,
           count(*) AS mentions, avg(score) AS avg_score
    FROM state_mentions JOIN articles USING (article_id) LEFT JOIN scores USING (article_id)
    GROUP BY ALL
)
SELECT y.*, p.avg_score AS previous_avg_score
FROM yearly y
LEFT JOIN yearly p ON p.state_name = y.state_name AND p.publication_year = y.publication_year - 1
WHERE y.publication_year IS NOT NULL
