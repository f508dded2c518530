WITH ${hits},
sets AS (
    SELECT *, count(*) OVER (PARTITION BY state_name) AS size
    FROM (SELECT DISTINCT state_name, article_id FROM hits)
)
SELECT a.state_name AS state_a, b.state_name AS state_b, count(*) AS shared_articles,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.article_id = b.article_id AND a.state_name < b.state_name
GROUP BY a.state_name, b.state_name, a.size, b.size
