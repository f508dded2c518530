WITH ${scores}, documents AS (FROM articles), ${nearest_names},
named AS (
    SELECT coalesce(s.matched_name, '(none)') AS section_name,
           coalesce(t.matched_name, '(none)') AS article_type, score
    FROM articles LEFT JOIN scores USING (article_id)
    LEFT JOIN nearest_names s ON s.field = 'section_name' AND s.raw_value = articles.section_name
    LEFT JOIN nearest_names t ON t.field = 'type_of_material' AND t.raw_value = type_of_material
)
SELECT 'detail' AS level, section_name, article_type, count(*) AS articles,
       count(score) AS scored_articles, avg(score) AS avg_score
FROM named GROUP BY section_name, article_type
UNION ALL SELECT 'section', section_name, '(all)', count(*), count(score), avg(score)
FROM named GROUP BY section_name
UNION ALL SELECT 'total', '(all)', '(all)', count(*), count(score), avg(score) FROM named
