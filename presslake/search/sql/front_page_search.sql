WITH ${searchable}
SELECT article_id, headline.main AS headline, print_section, publication_date
FROM searchable
WHERE list_contains(words, 'budget') AND print_page = '1'
  AND (upper(print_section) IN ('A', '1') OR print_section IS NULL)
