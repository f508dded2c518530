WITH ${scores}, ${state_mentions},
about AS (SELECT DISTINCT article_id, state_name, true AS own FROM state_mentions),
sides AS (
    SELECT state_name, own, count(*) AS n, avg(score) AS mean,
           CASE WHEN min(score) = max(score) AND n > 1 THEN 0 ELSE var_samp(score) END AS variance
    FROM (FROM articles JOIN scores USING (article_id), states)
    LEFT JOIN about USING (article_id, state_name)
    GROUP BY state_name, own
)
SELECT a.state_name, a.n AS articles, a.mean AS avg_score, b.mean AS others_avg_score,
       (a.mean - b.mean) / nullif(sqrt(a.variance / a.n + b.variance / b.n), 0) AS t_value
FROM sides a LEFT JOIN sides b ON b.state_name = a.state_name AND b.own IS NULL
WHERE a.own
