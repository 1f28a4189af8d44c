WITH RECURSIVE held AS (
    SELECT *, count(*) OVER (PARTITION BY username) AS holders
    FROM (SELECT user_id, username FROM past_users UNION SELECT user_id, username FROM staged_users)
    WHERE user_id IS NOT NULL
),
nodes AS (SELECT DISTINCT user_id AS node FROM held),
links AS (SELECT x.user_id AS a, y.user_id AS b FROM held x JOIN held y USING (username) WHERE x.holders <= 20),
-- include smallest_reachable
SELECT node AS user_id, smallest AS group_id, count(*) OVER (PARTITION BY smallest) AS group_size FROM reached
