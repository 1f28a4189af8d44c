WITH
-- include distinct_ties
, visits AS (SELECT trend_id, user_id, request_date::DATE AS day FROM trend_searches WHERE request_date IS NOT NULL),
days AS (
    SELECT trend_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS request_day
    FROM visits GROUP BY trend_id
)
SELECT d.trend_id, request_day, count(*) FILTER (day = request_day) AS search_count, count(day) / 7 AS mean_7d,
       sum(search_count) OVER (PARTITION BY d.trend_id ORDER BY request_day)::BIGINT AS running_count,
       count(DISTINCT user_id) AS users_7d
FROM days d LEFT JOIN visits v ON v.trend_id = d.trend_id AND day BETWEEN request_day - 6 AND request_day
GROUP BY d.trend_id, request_day
