-- Scores the column text of the relation texts, whose key is id.
term_sums AS (
    SELECT id, sum(value) AS total, count(*) AS terms
    FROM (SELECT id, unnest(${words}) AS term FROM texts) JOIN lexicon USING (term)
    GROUP BY ALL
),
lexicon_scores AS (
    SELECT texts.*, coalesce(terms, 0) AS terms,
           CASE WHEN text IS NOT NULL THEN coalesce(total, 0) END::BIGINT AS lexicon_score,
           CASE WHEN lexicon_score > 0 THEN 1 WHEN lexicon_score IS NULL THEN -1 ELSE 0 END AS label
    FROM texts LEFT JOIN term_sums USING (id)
)
