WITH ${hits}
SELECT article_id, count(*) AS hits,
       count(*) FILTER (h.headline IS DISTINCT FROM f.headline
                        OR h.word_count IS DISTINCT FROM f.word_count
                        OR len(json_extract(h.doc, '$.keywords[*]')) <> len(f.keyword_list))
                            AS changed_hits,
       f.headline AS first_headline, last(h.headline ORDER BY h.nth) AS last_headline
FROM hits h JOIN first_hits f USING (article_id)
GROUP BY article_id, f.headline
HAVING changed_hits > 0
