-- Ranks the relation people, which has a raw_name and a score per mention.
${name_parts},
top_people AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, full_name))::INT AS position, full_name,
           count(*) AS mentions, avg(score) AS avg_score
    FROM name_parts GROUP BY full_name
    QUALIFY position <= 10
)
