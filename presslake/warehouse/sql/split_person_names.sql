WITH ${keywords},
people AS (
    SELECT value AS raw_name, count(*) AS mentions FROM keywords
    WHERE kind = 'persons' AND value <> '' GROUP BY ALL
),
${name_parts}
SELECT raw_name, first_name, middle, last_name, qualifier, full_name, mentions FROM name_parts
