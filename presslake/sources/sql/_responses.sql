responses AS (
    SELECT response_id, state_name, page_no, fetched_at, readable,
           CASE WHEN json_type(valid_body, '$.response.docs') = 'ARRAY'
                THEN json_extract(valid_body, '$.response.docs[*]') END AS docs
    FROM (SELECT DISTINCT *, coalesce(json_valid(body), false) AS readable,
                 CASE WHEN json_valid(body) THEN body END AS valid_body
          FROM search_pages)
)
