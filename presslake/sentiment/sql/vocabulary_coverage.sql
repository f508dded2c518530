WITH texts AS (
    SELECT article_id, year(${publication_date})::INT AS publication_year, ${tokens} AS token_list
    FROM (SELECT *, headline.main AS text FROM articles)
),
known AS (
    SELECT article_id, count(*) AS known_tokens, min(place) AS first_known
    FROM (SELECT article_id, unnest(token_list) AS token,
        generate_subscripts(token_list, 1) AS place FROM texts)
    JOIN model_weights USING (token)
    GROUP BY ALL
)
SELECT publication_year, count(*) AS articles, sum(len(token_list))::BIGINT AS tokens,
       sum(len(token_list) - coalesce(known_tokens, 0))::BIGINT AS unknown_tokens,
       count(*) FILTER (len(token_list) > 10) AS truncated_articles,
       count(*) FILTER (first_known IS NULL OR first_known > 10) AS blind_articles
FROM texts LEFT JOIN known USING (article_id)
GROUP BY ALL
