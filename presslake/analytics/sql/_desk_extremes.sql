-- Ranks the relation desk_mentions, which has a news_desk and a score per state mention.
qualified_desks AS (
    SELECT news_desk, count(*) AS mentions, avg(score) AS avg_score FROM desk_mentions
    GROUP BY ALL HAVING count(*) >= 25 AND count(score) > 0
),
desk_extremes AS (
    SELECT side, (row_number() OVER (
               PARTITION BY side ORDER BY round(direction * avg_score, 12), news_desk))::INT
                   AS position,
           news_desk, mentions, avg_score
    FROM qualified_desks, (VALUES ('positive', -1), ('negative', 1)) sides(side, direction)
    QUALIFY position <= 5
)
