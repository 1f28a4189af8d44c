WITH
-- include distinct_ties
, marked AS (
    SELECT *, coalesce(request_date > lag(request_date) OVER timeline + INTERVAL 30 MINUTE, true) AS opens
    FROM trend_searches WHERE user_id IS NOT NULL AND request_date IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id, trend_id ORDER BY request_date)
)
SELECT user_id, trend_id, min(request_date) AS started_at, max(request_date) AS ended_at, count(*) AS search_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id, trend_id ORDER BY request_date) AS session FROM marked)
GROUP BY user_id, trend_id, session
