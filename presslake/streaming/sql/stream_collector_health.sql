WITH ${responses},
minutes AS (
    SELECT date_trunc('minute', fetched_at) AS minute_start, count(*) AS calls,
           count(*) - count(docs) AS failures, coalesce(sum(len(docs)), 0) AS hits
    FROM responses GROUP BY ALL
)
SELECT date_trunc('hour', minute_start) AS hour_start, sum(calls)::BIGINT AS responses,
       sum(failures)::BIGINT AS failed_responses, sum(hits)::BIGINT AS docs,
       (count(*) FILTER (calls > 5))::INT AS minutes_over_limit
FROM minutes GROUP BY ALL
