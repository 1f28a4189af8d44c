WITH
-- include distinct_ties
SELECT trend_id, period, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([strftime(request_date, '%Y-%m'), 'all']) AS period FROM trend_searches)
WHERE user_id IS NOT NULL AND request_date IS NOT NULL
GROUP BY ALL
