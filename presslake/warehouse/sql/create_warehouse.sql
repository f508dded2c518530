SELECT 'dim_article_types' AS table_name, article_type_id AS id, article_type AS name
FROM article_types
UNION ALL SELECT 'dim_news_desks', * FROM news_desks
UNION ALL SELECT 'dim_section_names', * FROM section_names
UNION ALL SELECT 'dim_subject_ids', *
FROM (VALUES (1, 'persons'), (2, 'organizations'), (3, 'glocations'), (4, 'subject'))
