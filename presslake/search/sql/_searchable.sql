searchable AS (
    SELECT *, ${words} AS words, ${publication_date} AS publication_date
    FROM (SELECT *, concat_ws(' ', headline.main, abstract, lead_paragraph, byline.original) AS text
          FROM articles)
)
