WITH ${hits}
SELECT fact_id, article_id, false AS is_new, NULL::BIGINT AS response_id FROM article_ids
UNION ALL
SELECT (SELECT coalesce(max(fact_id), 999) FROM article_ids) + row_number() OVER (ORDER BY fact_id),
       article_id, true, response_id
FROM first_hits ANTI JOIN article_ids USING (article_id)
