-- Ranks the relation terms, which has one row per scope, facet and article.
term_counts AS (
    SELECT scope, facet, term, count(*) AS term_count,
           sum(count(*) - count(term)) OVER (PARTITION BY scope, facet)::BIGINT AS missing,
           sum(count(term)) OVER (PARTITION BY scope, facet)::BIGINT AS total
    FROM terms GROUP BY scope, facet, term
),
commonest AS (
    SELECT scope, facet,
           (row_number() OVER (PARTITION BY scope, facet ORDER BY term_count DESC, term))::INT
               AS position,
           term, term_count, missing, total
    FROM term_counts WHERE term IS NOT NULL
    QUALIFY position <= 5
),
top_terms AS (
    SELECT *, (total - sum(term_count) OVER (PARTITION BY scope, facet))::BIGINT AS other
    FROM commonest
)
