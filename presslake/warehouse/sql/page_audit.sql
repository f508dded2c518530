WITH ${hits}
SELECT response_id, state_name, page_no,
       CASE WHEN NOT readable THEN 'unreadable' WHEN r.docs IS NULL THEN 'error'
            WHEN len(r.docs) = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(len(r.docs), 0)::INT AS docs,
       (SELECT count(*) FROM all_hits h
        WHERE h.response_id = r.response_id AND article_id IS NULL)::INT AS docs_without_id,
       count(r.docs) OVER (PARTITION BY state_name, page_no) = 0 AS refetch
FROM responses r
