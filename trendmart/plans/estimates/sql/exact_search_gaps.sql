WITH searches AS (
    SELECT user_id, date_trunc('second', request_date) AS time
    FROM (SELECT DISTINCT * FROM staged_requested WHERE user_id IS NOT NULL AND request_date IS NOT NULL)
)
SELECT time::DATE AS request_day, list(gap ORDER BY gap) AS gaps
FROM (SELECT time, date_diff('second', lag(time) OVER (PARTITION BY user_id ORDER BY time), time) AS gap FROM searches)
WHERE gap IS NOT NULL
GROUP BY ALL
