WITH texts AS (SELECT headline_id AS id, headline_text AS text, publish_date FROM raw_headlines),
${lexicon_scores}
SELECT year(publish_date)::INT AS publish_year, label, count(*) AS headlines,
       count(*) FILTER (terms = 0) AS without_terms,
       count(*) / sum(count(*)) OVER (PARTITION BY publish_year) AS share
FROM lexicon_scores
GROUP BY publish_year, label
