WITH ${hits}
SELECT article_id, headline, doc ->> 'abstract' AS abstract,
       doc ->> 'lead_paragraph' AS lead_paragraph, doc ->> 'web_url' AS web_url
FROM first_hits
