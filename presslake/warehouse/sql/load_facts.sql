WITH ${hits},
documents AS (
    SELECT *, doc ->> 'news_desk' AS news_desk, doc ->> 'section_name' AS section_name,
           doc ->> 'type_of_material' AS type_of_material, doc ->> 'print_page' AS raw_page,
           list_has_all(json_keys(doc), ['print_page', 'print_section']) AS in_print
    FROM first_hits
),
${nearest_names}
SELECT fact_id, ${publication_date} AS publication_date, word_count,
       len(keyword_list)::INT AS total_keywords, len(author_list)::INT AS total_authors,
       len(string_split(headline, ' '))::INT AS words_in_headline, in_print,
       CASE WHEN in_print THEN ${page_number} END AS print_page,
       CASE WHEN in_print THEN doc ->> 'print_section' END AS print_section,
       t.matched_id AS article_type_id, d.matched_id AS news_desk_id,
       s.matched_id AS section_name_id
FROM documents
LEFT JOIN nearest_names t ON t.field = 'type_of_material' AND t.raw_value = type_of_material
LEFT JOIN nearest_names d ON d.field = 'news_desk' AND d.raw_value = news_desk
LEFT JOIN nearest_names s ON s.field = 'section_name' AND s.raw_value = section_name
