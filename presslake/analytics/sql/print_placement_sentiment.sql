WITH ${scores},
placed AS (
    SELECT year(${publication_date})::INT AS publication_year, score,
           CASE WHEN print_page IS NULL THEN 'online'
                WHEN print_page = '1' AND coalesce(print_section, 'A') IN ('A', '1') THEN 'front'
                ELSE 'inside' END AS placement
    FROM articles LEFT JOIN scores USING (article_id)
)
SELECT publication_year, placement, count(*) AS articles,
       count(*) / sum(count(*)) OVER (PARTITION BY publication_year) AS share,
       avg(score) AS avg_score
FROM placed WHERE publication_year IS NOT NULL
GROUP BY publication_year, placement
