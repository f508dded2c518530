WITH ${searchable}, ${keywords},
matches AS (
    SELECT 'paper_on_orvessa' AS filter_name, * FROM searchable
    WHERE lower(source) = 'the velmar courier' AND article_id IN (
        SELECT article_id FROM keywords WHERE kind = 'glocations' AND lower(value) = 'orvessa')
    UNION ALL SELECT 'politics_or_sport', * FROM searchable
    WHERE lower(news_desk) IN ('statehouse', 'athletics')
    UNION ALL SELECT 'budget_front_page', * FROM searchable
    WHERE list_contains(words, 'budget') AND print_page = '1'
      AND (upper(print_section) IN ('A', '1') OR print_section IS NULL)
    UNION ALL SELECT 'online_multimedia', * FROM searchable
    WHERE document_type = 'multimedia' AND print_page IS NULL
    UNION ALL SELECT 'clubs_from_agencies', * FROM searchable
    WHERE lower(source) IS DISTINCT FROM 'the velmar courier' AND article_id IN (
        SELECT article_id
        FROM (SELECT article_id, unnest(${words}) AS word
              FROM (SELECT article_id, value AS text FROM keywords WHERE kind = 'organizations'))
        WHERE word IN ('athletic', 'club') GROUP BY ALL HAVING count(DISTINCT word) = 2)
    UNION ALL SELECT 'long_harbor_reads', * FROM searchable
    WHERE regexp_matches(lower(headline.main), '(^|[^\p{L}\p{N}])harb') AND word_count >= 1500
      AND year(publication_date) BETWEEN 2010 AND 2019
)
SELECT filter_name, article_id, headline.main AS headline, publication_date FROM matches
