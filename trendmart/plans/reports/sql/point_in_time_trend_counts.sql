WITH homes AS (SELECT DISTINCT * FROM past_lives_in WHERE region_id IS NOT NULL),
listings AS (SELECT DISTINCT * FROM past_contains WHERE trend_id IS NOT NULL),
dated AS (
    SELECT *,
           (SELECT max(snapshot_date) FROM (SELECT DISTINCT snapshot_date FROM past_contains)
            WHERE snapshot_date <= request_date) AS listing_day,
           (SELECT max(snapshot_date) FROM homes h WHERE h.user_id = s.user_id AND snapshot_date <= request_date) AS home_day
    FROM staged_requested s
)
SELECT date_trunc('month', request_date)::DATE AS request_month, trend_id, region_id, count(*) AS search_count,
       count(DISTINCT s.user_id) AS user_count
FROM dated s
JOIN listings l ON l.text = s.text AND l.snapshot_date = listing_day
LEFT JOIN homes h ON h.user_id = s.user_id AND h.snapshot_date = home_day
GROUP BY ALL
