WITH ${hits}, ${children}
SELECT table_id, fact_id,
       CASE child ->> 'name' WHEN 'organizations' THEN 2 WHEN 'glocations'
           THEN 3 ELSE 4 END AS subject_id,
       try_cast(rank AS INT) AS subject_rank, major_subject, upper(child ->> 'value') AS subject
FROM children WHERE child_table = 'subject_others'
