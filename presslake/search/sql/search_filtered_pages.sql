WITH selected AS (
    SELECT article_id, web_url, ${publication_date} AS publication_date, count(*) OVER () AS hits
    FROM articles
    WHERE lower(source) = 'the velmar courier' AND lower(news_desk) IN ('statehouse', 'athletics')
      AND document_type = 'article'
          AND publication_date BETWEEN DATE '2005-01-01' AND DATE '2020-12-31'
),
ranked AS (
    SELECT 'newest' AS sort_order,
           row_number() OVER (ORDER BY publication_date DESC, article_id) - 1 AS n, *
    FROM selected
    UNION ALL
    SELECT 'oldest', row_number() OVER (ORDER BY publication_date, article_id) - 1, * FROM selected
)
SELECT sort_order, (n // 10)::INT AS page_no, (n % 10)::INT AS position, article_id, web_url,
       publication_date, hits
FROM ranked WHERE n < 1000
