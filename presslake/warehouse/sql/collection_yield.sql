WITH ${hits}
SELECT r.state_name, count(DISTINCT response_id) AS responses, count(article_id) AS hits,
       count(DISTINCT article_id) AS articles, count(*) FILTER (nth = 1) AS first_seen
FROM responses r LEFT JOIN hits USING (response_id)
GROUP BY ALL
