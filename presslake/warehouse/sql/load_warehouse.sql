WITH ${hits}, ${children}
SELECT fact_id, article_id, ${publication_date} AS publication_date,
       (count(*) FILTER (child_table = 'authors'))::INT AS author_rows,
       (count(*) FILTER (child_table = 'subject_people'))::INT AS people_rows,
       (count(*) FILTER (child_table = 'subject_others'))::INT AS other_rows
FROM first_hits LEFT JOIN children USING (fact_id)
GROUP BY ALL
