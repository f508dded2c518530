-- The rows of the three child tables of first_hits, including those past the 999th.
list_entries AS (
    SELECT fact_id, 'authors' AS child_table, unnest(author_list) AS child,
           generate_subscripts(author_list, 1) AS place
    FROM first_hits
    UNION ALL
    SELECT fact_id,
           CASE WHEN (child ->> 'name') = 'persons' THEN 'subject_people'
                WHEN (child ->> 'name') IN ('organizations', 'glocations', 'subject')
                THEN 'subject_others' END,
           child, place
    FROM (SELECT fact_id, unnest(keyword_list) AS child,
                 generate_subscripts(keyword_list, 1) AS place
          FROM first_hits)
),
ranked_entries AS (SELECT *, try_cast(child ->> 'rank' AS BIGINT) AS rank FROM list_entries),
all_children AS (
    SELECT *, row_number() OVER (
        PARTITION BY fact_id, child_table ORDER BY rank NULLS FIRST, place) AS n
    FROM ranked_entries
    WHERE child_table IS NOT NULL
),
children AS (
    SELECT *, CAST(fact_id + n * 0.001 AS DECIMAL(18, 3)) AS table_id,
           coalesce((child ->> 'major') = 'Y', false) AS major_subject
    FROM all_children
    WHERE n <= 999
)
