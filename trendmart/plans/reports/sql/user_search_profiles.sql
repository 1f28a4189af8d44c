WITH
-- include distinct_ties
, days AS (
    SELECT user_id, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS run
    FROM (SELECT DISTINCT user_id, request_date::DATE AS day FROM staged_requested WHERE request_date IS NOT NULL)
),
streaks AS (SELECT user_id, count(*) AS n FROM days GROUP BY user_id, run),
interests AS (SELECT user_id, trend_id, count(*) AS n FROM trend_searches GROUP BY ALL)
SELECT u.user_id, count(s.user_id) AS search_count, count(DISTINCT text) AS text_count,
       count(DISTINCT request_date::DATE)::INT AS active_days,
       (SELECT coalesce(max(n), 0)::INT FROM streaks WHERE user_id = u.user_id) AS longest_streak,
       max(request_date) AS last_search,
       (SELECT count(*)::INT FROM interests WHERE user_id = u.user_id) AS trend_count,
       (SELECT first(trend_id ORDER BY n DESC, trend_id) FROM interests WHERE user_id = u.user_id) AS top_trend_id
FROM (SELECT DISTINCT user_id FROM staged_users WHERE user_id IS NOT NULL) u
LEFT JOIN staged_requested s ON s.user_id = u.user_id
GROUP BY u.user_id
