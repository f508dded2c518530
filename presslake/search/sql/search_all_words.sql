WITH ${searchable},
queries AS (
    SELECT text AS query, ${words} AS wanted
    FROM (VALUES ('harbor budget'), ('River FERRY vote'), ('café')) given(text)
),
headlines AS (
    SELECT article_id, ${words} AS headline_words
    FROM (SELECT article_id, coalesce(headline.main, '') AS text FROM articles)
)
SELECT query, article_id, len(list_filter(words, lambda w: list_contains(wanted, w)))::INT
       AS occurrences,
       list_has_all(headline_words, wanted) AS in_headline
FROM searchable JOIN headlines USING (article_id) JOIN queries ON list_has_all(words, wanted)
