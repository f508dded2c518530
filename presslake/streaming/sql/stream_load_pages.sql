-- Which article gets which fact_id depends on the arrival. These are the ids of a single batch.
WITH ${hits}
SELECT article_id, fact_id, response_id, headline, word_count, hits FROM first_hits
