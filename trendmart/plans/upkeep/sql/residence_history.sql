WITH calendar AS (
    SELECT snapshot_date, row_number() OVER days AS position, lead(snapshot_date) OVER days AS day_after
    FROM (SELECT DISTINCT snapshot_date FROM past_lives_in)
    WINDOW days AS (ORDER BY snapshot_date)
),
pairs AS (SELECT DISTINCT * FROM past_lives_in WHERE user_id IS NOT NULL AND region_id IS NOT NULL),
runs AS (
    SELECT *, position - row_number() OVER (PARTITION BY user_id, region_id ORDER BY position) AS run
    FROM pairs JOIN calendar USING (snapshot_date)
),
periods AS (
    SELECT user_id, region_id, min(snapshot_date) AS valid_from, last(day_after ORDER BY position) AS valid_to,
           count(*)::INT AS snapshot_count
    FROM runs GROUP BY user_id, region_id, run
)
SELECT *, CASE
    WHEN EXISTS (FROM pairs WHERE pairs.user_id = periods.user_id AND snapshot_date = valid_to) THEN 'moved'
    WHEN valid_to IS NOT NULL THEN 'vanished'
END AS end_reason
FROM periods
