WITH ${keywords},
authors AS (SELECT article_id, unnest(byline.person) AS person FROM articles)
SELECT article_id, 'bad_date' AS rule FROM articles
WHERE pub_date IS NOT NULL AND ${publication_date} IS NULL
UNION SELECT article_id, 'word_count_range' FROM articles
WHERE word_count NOT BETWEEN -2147483648 AND 2147483647
UNION SELECT article_id, 'long_print_section' FROM articles WHERE length(print_section) > 5
UNION SELECT article_id, 'long_keyword' FROM keywords WHERE length(value) > 255
UNION SELECT article_id, 'long_author' FROM authors
WHERE greatest(length(person.firstname), length(person.middlename), length(person.lastname),
               length(person.qualifier), length(person.role)) > 255
UNION SELECT article_id, 'too_many_children' FROM articles WHERE len(byline.person) > 999
UNION SELECT article_id, 'too_many_children' FROM keywords
WHERE kind IN ('persons', 'organizations', 'glocations', 'subject')
GROUP BY article_id, kind = 'persons' HAVING count(*) > 999
