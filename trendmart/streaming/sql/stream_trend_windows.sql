WITH
-- include distinct_ties
, placed AS (
    SELECT trend_id, time_bucket(INTERVAL 15 MINUTE, request_date) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM trend_searches WHERE request_date IS NOT NULL
)
SELECT trend_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS search_count
FROM placed
GROUP BY trend_id, window_start
