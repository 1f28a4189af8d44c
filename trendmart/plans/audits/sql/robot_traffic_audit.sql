WITH
-- include distinct_ties
, robots AS (
    SELECT DISTINCT user_id AS robot FROM (
-- include search_sessions
    ) WHERE peak_per_minute >= 10
)
SELECT trend_id, count(*) AS search_count, count(DISTINCT robot) AS robot_count,
       count(robot) AS robot_searches, count(robot) / count(*) AS robot_share
FROM trend_searches LEFT JOIN robots ON robot = user_id
WHERE user_id IS NOT NULL
GROUP BY trend_id
