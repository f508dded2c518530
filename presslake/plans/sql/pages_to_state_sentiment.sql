WITH ${loaded_state_mentions}
SELECT state_name, count(*) AS mentions, avg(score) AS avg_score FROM state_mentions GROUP BY ALL
