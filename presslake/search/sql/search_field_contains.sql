WITH ${keywords},
field_values AS (
    SELECT article_id, kind AS field, value AS text, place FROM keywords WHERE kind <> 'news_desk'
    UNION ALL SELECT article_id, 'news_desk', news_desk, 1 FROM articles
),
filters(field, wanted) AS (
    VALUES ('organizations', ['athletic', 'club']), ('glocations', ['eskary']),
        ('news_desk', ['statehouse'])
)
SELECT field, article_id, count(*)::INT AS matching_values, arg_min(text, place) AS first_value
FROM field_values JOIN filters USING (field)
WHERE list_has_all(${words}, wanted)
GROUP BY ALL
