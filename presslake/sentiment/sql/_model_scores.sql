-- Scores the column text of the relation texts, whose key is id.
positions AS (
    SELECT id, coalesce(unnest(list_resize(${tokens}, 10)), '[PAD]') AS token FROM texts
),
model_scores AS (
    SELECT id, 1 / (1 + exp(-sum(coalesce(entry.weight, 0)) / 10)) AS score
    FROM positions p
    LEFT JOIN model_weights known USING (token)
    LEFT JOIN model_weights entry
        ON entry.token = CASE WHEN known.token IS NOT NULL OR p.token = '[PAD]'
            THEN p.token ELSE '[UNK]' END
    GROUP BY id
)
