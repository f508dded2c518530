WITH ${responses},
paused AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY state_name ORDER BY fetched_at)
                           + INTERVAL 120 SECOND AS after_pause
    FROM responses
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY state_name ORDER BY fetched_at)
           AS run
    FROM paused
)
SELECT state_name, min(fetched_at) AS run_start, max(fetched_at) AS run_end, count(*) AS responses,
       (count(DISTINCT page_no) FILTER (docs IS NOT NULL AND page_no BETWEEN 0 AND 9))::INT
           AS good_pages,
       good_pages = 10 AS complete
FROM numbered GROUP BY state_name, run
