entries AS (SELECT DISTINCT *, ${score_value} AS value FROM headline_scores),
scores AS (
    SELECT article_id, entry_id, headline AS scored_headline, value AS score
    FROM entries
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY entry_id DESC) = 1
)
