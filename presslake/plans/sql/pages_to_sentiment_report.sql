WITH ${loaded_state_mentions},
documents AS (
    SELECT fact_id, doc ->> 'news_desk' AS news_desk, doc ->> 'section_name' AS section_name,
           doc ->> 'type_of_material' AS type_of_material
    FROM first_hits
),
${nearest_names},
desk_mentions AS (
    SELECT matched_name AS news_desk, score
    FROM state_mentions JOIN documents USING (fact_id)
    JOIN nearest_names ON field = 'news_desk' AND raw_value = news_desk
),
${desk_extremes},
people AS (
    SELECT child ->> 'value' AS raw_name, score FROM children JOIN fact_scores USING (fact_id)
    WHERE child_table = 'subject_people' AND raw_name <> ''
),
${top_people}
SELECT 'overall' AS section, 'all' AS name, count(*) AS row_count, avg(score) AS avg_score
FROM fact_scores
UNION ALL SELECT 'state', state_name, count(*), avg(score) FROM state_mentions GROUP BY state_name
UNION ALL SELECT side || '_desk', news_desk, mentions, avg_score FROM desk_extremes
UNION ALL SELECT 'person', full_name, mentions, avg_score FROM top_people
