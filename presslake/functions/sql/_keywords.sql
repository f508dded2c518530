keywords AS (
    SELECT article_id, keyword.name AS kind, keyword.value AS value, keyword.major AS major, place
    FROM (SELECT article_id, unnest(keywords) AS keyword, generate_subscripts(keywords, 1) AS place
          FROM articles)
)
