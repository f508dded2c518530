WITH ${vocabulary},
texts AS (SELECT article_id, headline.main AS text FROM articles),
positions AS (
    SELECT article_id, unnest(range(10)) AS place,
           coalesce(unnest(list_resize(${tokens}, 10)), '[PAD]') AS token
    FROM texts
)
SELECT article_id, list(coalesce(token_id, 1) ORDER BY place) AS token_ids
FROM positions LEFT JOIN vocabulary USING (token)
GROUP BY ALL
