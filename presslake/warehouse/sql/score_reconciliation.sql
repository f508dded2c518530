WITH ${scores}
SELECT article_id, fact_id,
       CASE WHEN fact_id IS NULL THEN 'unknown_article'
            WHEN count(entry_id) = 0 THEN 'no_entry'
            WHEN count(value) = 0 THEN 'no_valid_score'
            WHEN count(DISTINCT value) > 1 THEN 'conflict' END AS problem,
       count(entry_id) AS entries, count(value) AS valid_entries
FROM article_ids FULL JOIN entries USING (article_id)
GROUP BY article_id, fact_id
HAVING problem IS NOT NULL
