WITH ${hits}, ${children},
people AS (SELECT *, child ->> 'value' AS raw_name FROM children
      WHERE child_table = 'subject_people'),
${name_parts}
SELECT table_id, fact_id, 1 AS subject_id, try_cast(rank AS INT) AS subject_rank, major_subject,
       first_name, middle, last_name, qualifier
FROM name_parts
