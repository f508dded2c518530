token_counts AS (
    SELECT token, count(*) AS occurrences,
           (1 + row_number() OVER (ORDER BY count(*) DESC, token))::INT AS token_id
    FROM (SELECT unnest(${tokens}) AS token
          FROM (SELECT headline_text AS text FROM labelled_headlines))
    GROUP BY token
),
vocabulary AS (
    SELECT 0 AS token_id, '[PAD]' AS token, 0::BIGINT AS occurrences
    UNION ALL SELECT 1, '[UNK]', coalesce(sum(occurrences), 0)::BIGINT FROM token_counts
    WHERE token_id >= 5000
    UNION ALL SELECT token_id, token, occurrences FROM token_counts WHERE token_id < 5000
)
