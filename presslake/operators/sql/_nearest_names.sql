-- Matches the desks, sections and types of the relation documents. levenshtein() counts bytes, so
-- each pair is first rewritten with one byte per character.
spellings AS (
    SELECT field, raw_value, count(*) AS articles
    FROM (UNPIVOT (SELECT news_desk, section_name, type_of_material FROM documents)
          ON news_desk, section_name, type_of_material INTO NAME field VALUE raw_value)
    WHERE raw_value NOT IN ('', 'None')
    GROUP BY ALL
),
controlled AS (
    SELECT *, array_to_string(list_distinct(regexp_extract_all(name, '[^ -~]')), '') AS wide,
           array_to_string(list_transform(range(1, 31), lambda i: chr(i::INT)), '') AS narrow
    FROM (SELECT 'news_desk' AS field, news_desk_id AS id, news_desk AS name FROM news_desks
          UNION ALL SELECT 'section_name', section_name_id, section_name FROM section_names
          UNION ALL SELECT 'type_of_material', article_type_id, article_type FROM article_types)
),
distances AS (
    SELECT field, raw_value, articles, id, name, levenshtein(
        translate(regexp_replace(raw_value, '[^ -~' || wide || ']', chr(127), 'g'), wide, narrow),
        translate(name, wide, narrow)) AS distance
    FROM spellings JOIN controlled USING (field)
),
nearest_names AS (
    SELECT field, raw_value, id AS matched_id, name AS matched_name, distance::INT AS distance,
           (count(*) OVER (PARTITION BY field, raw_value, distance))::INT AS tied_names, articles
    FROM distances
    QUALIFY row_number() OVER (PARTITION BY field, raw_value ORDER BY distance, id) = 1
)
