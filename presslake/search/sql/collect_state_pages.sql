WITH ${state_mentions},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY state_name ORDER BY publication_date DESC,
           article_id) - 1 AS n,
           count(*) OVER (PARTITION BY state_name) AS hits
    FROM (SELECT DISTINCT state_name, article_id, ${publication_date} AS publication_date
          FROM state_mentions JOIN articles USING (article_id)
          WHERE lower(source) = 'the velmar courier')
    WHERE publication_date >= DATE '2000-01-01'
)
SELECT state_name, (n // 10)::INT AS page_no, (n % 10)::INT AS position, article_id,
       publication_date, hits
FROM ranked WHERE n < 100
