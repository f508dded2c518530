people AS (
    SELECT value AS raw_name, score FROM keywords LEFT JOIN scores USING (article_id)
    WHERE kind = 'persons' AND value <> ''
)
