WITH ${searchable},
frequencies AS (
    SELECT article_id, term, length(s.text) AS size,
           len(list_filter(words, lambda w: w = term))
               + 2 * len(list_filter(headline_words, lambda w: w = term)) AS frequency,
           count(*) OVER (PARTITION BY term) AS holders
    FROM searchable s
    JOIN (SELECT article_id, ${words} AS headline_words
          FROM (SELECT article_id, coalesce(headline.main, '') AS text FROM articles))
              USING (article_id)
    JOIN (VALUES ('harbor'), ('budget'), ('vote')) given(term) ON list_contains(words, term)
),
ranked AS (
    SELECT article_id,
           sum(ln(1 + (corpus.n - holders + 0.5) / (holders + 0.5)) * frequency * 2.2
               / (frequency + 1.2 * (0.25 + 0.75 * size / corpus.mean_size))) AS relevance,
           row_number() OVER (ORDER BY round(relevance, 9) DESC, article_id) - 1 AS place,
           count(*) OVER () AS hits
    FROM frequencies, (SELECT count(*) AS n, avg(length(text)) AS mean_size FROM searchable) corpus
    GROUP BY article_id
)
SELECT 'harbor budget vote' AS query, (place // 10)::INT AS page_no, (place % 10)::INT AS position,
       article_id, headline.main AS headline, publication_date, relevance, hits
FROM ranked JOIN searchable USING (article_id)
WHERE place < 1000
