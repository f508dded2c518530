${hits}, ${children},
texts AS (SELECT fact_id AS id, headline AS text FROM first_hits),
${model_scores},
fact_scores AS (SELECT id AS fact_id, round(score, 5) AS score FROM model_scores),
state_mentions AS (
    SELECT fact_id, state_name, score
    FROM children JOIN fact_scores USING (fact_id)
    JOIN states ON (child ->> 'name') = 'glocations'
        AND upper(child ->> 'value') = upper(state_name)
    WHERE child_table = 'subject_others'
)
