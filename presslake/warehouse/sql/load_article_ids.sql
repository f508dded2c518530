WITH ${hits}
SELECT fact_id, article_id, response_id, position, hits FROM first_hits
