WITH calendar AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS day_after
    FROM (SELECT DISTINCT snapshot_date FROM past_lives_in)
),
present AS (FROM past_lives_in WHERE region_id IS NOT NULL),
earlier AS (SELECT user_id, region_id, day_after AS snapshot_date FROM present JOIN calendar USING (snapshot_date))
SELECT snapshot_date, o.region_id AS from_region_id, n.region_id AS to_region_id, count(*) AS user_count
FROM (FROM earlier EXCEPT FROM present) o
JOIN (FROM present EXCEPT FROM earlier) n USING (user_id, snapshot_date)
GROUP BY ALL
