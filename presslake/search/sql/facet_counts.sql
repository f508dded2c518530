WITH terms AS (
    SELECT 0 AS scope,
           unnest(['document_type', 'news_desk', 'section_name', 'source', 'subsection_name',
                   'type_of_material', 'day_of_week', 'pub_month', 'pub_year']) AS facet,
           unnest([document_type, news_desk, section_name, source, subsection_name,
                   type_of_material, dayname(day), month(day)::VARCHAR, year(day)::VARCHAR]) AS term
    FROM (SELECT *, ${publication_date} AS day FROM articles)
),
${top_terms}
SELECT * EXCLUDE (scope) FROM top_terms
