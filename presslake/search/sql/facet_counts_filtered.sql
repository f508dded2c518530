WITH ${searchable},
terms AS (
    SELECT scope, unnest(['source', 'news_desk', 'day_of_week']) AS facet,
           unnest([source, news_desk, dayname(publication_date)]) AS term
    FROM searchable, (VALUES (false), (true)) scopes(scope)
    WHERE list_contains(words, 'harbor')
      AND (NOT scope OR publication_date BETWEEN DATE '2012-01-01' AND DATE '2016-12-31')
),
${top_terms}
SELECT scope AS facet_filter, * EXCLUDE (scope) FROM top_terms
