WITH checks(table_name, key_column) AS (
    VALUES ('articles', 'article_id'), ('articles', 'web_url'), ('article_ids', 'fact_id'),
           ('article_ids', 'article_id'), ('headline_scores', 'entry_id'),
           ('headline_scores', 'article_id'), ('search_pages', 'response_id')
),
key_values(table_name, key_column, value) AS (
    SELECT 'articles', 'article_id', article_id FROM articles
    UNION ALL SELECT 'articles', 'web_url', web_url FROM articles
    UNION ALL SELECT 'article_ids', 'fact_id', fact_id::VARCHAR FROM article_ids
    UNION ALL SELECT 'article_ids', 'article_id', article_id FROM article_ids
    UNION ALL SELECT 'headline_scores', 'entry_id', entry_id::VARCHAR FROM headline_scores
    UNION ALL SELECT 'headline_scores', 'article_id', article_id FROM headline_scores
    UNION ALL SELECT 'search_pages', 'response_id', response_id::VARCHAR FROM search_pages
),
copies AS (SELECT table_name, key_column, value, count(*) AS n FROM key_values GROUP BY ALL)
SELECT table_name, key_column, coalesce(sum(n), 0)::BIGINT AS total_rows, count(n) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, total_rows = distinct_keys AS passed
FROM checks LEFT JOIN copies USING (table_name, key_column)
GROUP BY table_name, key_column
