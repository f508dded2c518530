WITH ${scores}, ${state_mentions}, ${archive_desk_mentions}, ${desk_extremes},
${archive_people}, ${top_people}
SELECT 'overall' AS section, 'all' AS name, count(*) AS row_count, avg(score) AS avg_score
FROM articles LEFT JOIN scores USING (article_id)
UNION ALL SELECT 'state', state_name, count(*), avg(score)
FROM state_mentions LEFT JOIN scores USING (article_id) GROUP BY state_name
UNION ALL SELECT side || '_desk', news_desk, mentions, avg_score FROM desk_extremes
UNION ALL SELECT 'person', full_name, mentions, avg_score FROM top_people
