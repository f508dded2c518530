-- Two loads number the articles as one would that reads the later pages after all earlier ones.
WITH search_pages AS (
    SELECT * REPLACE (
        dense_rank() OVER (ORDER BY fetched_at >= '2024-03-08', response_id) AS response_id)
    FROM main.search_pages
),
${hits}, ${children},
documents AS (
    SELECT *, doc ->> 'news_desk' AS news_desk, NULL::VARCHAR AS section_name,
           NULL::VARCHAR AS type_of_material
    FROM first_hits
),
${nearest_names}
SELECT fact_id, article_id, ${publication_date} AS publication_date, news_desks.news_desk,
       (count(*) FILTER (child_table = 'authors'))::INT AS author_rows,
       (count(*) FILTER (child_table = 'subject_people'))::INT AS people_rows,
       (count(*) FILTER (child_table = 'subject_others'))::INT AS other_rows
FROM documents
LEFT JOIN nearest_names ON field = 'news_desk' AND raw_value = documents.news_desk
LEFT JOIN news_desks ON news_desk_id = matched_id
LEFT JOIN children USING (fact_id)
GROUP BY ALL
