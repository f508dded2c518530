${keywords},
state_mentions AS (
    SELECT article_id, state_name, continental
    FROM keywords JOIN states ON kind = 'glocations' AND upper(value) = upper(state_name)
)
