WITH ${state_mentions},
texts AS (
    SELECT field || ':' || article_id AS id, *
    FROM (UNPIVOT (SELECT article_id, headline.main AS headline, abstract, lead_paragraph
          FROM articles)
          ON headline, abstract, lead_paragraph INTO NAME field VALUE text)
    WHERE text <> ''
),
${model_scores}
SELECT state_name, field, count(*) AS mentions, avg(score) AS avg_score
FROM state_mentions JOIN texts USING (article_id) JOIN model_scores USING (id)
GROUP BY ALL
