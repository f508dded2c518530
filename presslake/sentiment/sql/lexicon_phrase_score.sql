WITH RECURSIVE texts AS (
    SELECT id, ${words} AS words
    FROM (SELECT headline_id AS id, headline_text AS text FROM raw_headlines)
),
spans AS (
    SELECT id, start, size, array_to_string(words[start:start + size - 1], ' ') AS term
    FROM (SELECT id, words, generate_subscripts(words, 1) AS start FROM texts),
         (SELECT DISTINCT len(string_split(term, ' ')) AS size FROM lexicon)
    WHERE start + size - 1 <= len(words)
),
longest AS (
    SELECT id, start, max(size) AS size, arg_max(value, size) AS value
    FROM spans JOIN lexicon USING (term) GROUP BY ALL
),
reading AS (
    SELECT id, len(words) AS length, 1::BIGINT AS start, 0::BIGINT AS score, 0 AS terms FROM texts
    UNION ALL
    SELECT id, length, start + coalesce(size, 1), score + coalesce(value, 0),
           terms + (size IS NOT NULL)::INT
    FROM reading LEFT JOIN longest USING (id, start)
    WHERE start <= length
)
SELECT id AS headline_id, score AS lexicon_score, terms AS matched_terms,
       CASE WHEN score > 0 THEN 1 WHEN score IS NULL THEN -1 ELSE 0 END AS label
FROM texts LEFT JOIN (FROM reading WHERE start > length) USING (id)
