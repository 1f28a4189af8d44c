WITH
-- include distinct_ties
, audiences AS (
    SELECT *, count(*) OVER (PARTITION BY trend_id) AS users
    FROM (SELECT DISTINCT trend_id, user_id FROM trend_searches WHERE user_id IS NOT NULL)
),
pairs AS (
    SELECT a.trend_id AS trend_a, b.trend_id AS trend_b, a.users AS users_a, b.users AS users_b, count(*) AS shared_users
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.trend_id < b.trend_id
    GROUP BY ALL
)
SELECT *, shared_users / (users_a + users_b - shared_users) AS jaccard,
       (SELECT count(*) FROM listings a JOIN listings b USING (text)
        WHERE a.trend_id = trend_a AND b.trend_id = trend_b) AS shared_texts
FROM pairs
