WITH ${hits}, ${children}
SELECT response_id, NULL::INT AS position, NULL::VARCHAR AS article_id,
       CASE WHEN readable THEN 'error' ELSE 'unreadable' END AS reason
FROM responses WHERE docs IS NULL
UNION ALL
SELECT response_id, position, article_id, 'hit_without_id' FROM all_hits WHERE article_id IS NULL
UNION ALL
SELECT response_id, position, article_id, 'too_many_' || child_table
FROM first_hits JOIN all_children USING (fact_id) WHERE n = 1000
