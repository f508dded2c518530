WITH ${hits}, ${children}
SELECT table_id, fact_id, child ->> 'role' AS author_role, try_cast(rank AS INT) AS role_rank,
       upper(child ->> 'firstname') AS first_name, upper(child ->> 'middlename') AS middle,
       upper(child ->> 'lastname') AS last_name, child ->> 'qualifier' AS qualifier
FROM children WHERE child_table = 'authors'
