-- Splits the column raw_name of the relation people.
given_names AS (
    SELECT *, regexp_extract_all(
        regexp_replace(string_split(upper(raw_name), ',')[-1], '[^A-Z ]', '', 'g'),
        '[A-Z]+') AS tail
    FROM people
),
qualified_names AS (
    SELECT *, CASE WHEN tail[-1] IN ('JR', 'SR', 'II', 'III', 'IV', 'V')
           THEN tail[-1] END AS qualifier,
           CASE WHEN qualifier IS NULL THEN tail ELSE tail[:-2] END AS given
    FROM given_names
),
name_parts AS (
    SELECT *, given[1] AS first_name, CASE WHEN len(given) > 1 THEN given[-1] END AS middle,
           string_split(upper(raw_name), ',')[1] AS last_name,
           concat_ws(' ', first_name, middle, last_name, qualifier) AS full_name
    FROM qualified_names
)
