WITH headline_words AS (
    SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT article_id, ${words} AS words
          FROM (SELECT article_id, headline.main AS text FROM articles))
)
SELECT prefix, article_id, count(*)::INT AS matching_words, arg_min(word, place) AS first_word
FROM headline_words
JOIN (VALUES ('harb'), ('budget'), ('vot'), ('jalapeñ')) given(prefix) ON starts_with(word, prefix)
GROUP BY ALL
