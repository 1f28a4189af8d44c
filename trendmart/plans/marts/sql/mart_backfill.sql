WITH ages AS (
    SELECT snapshot_date, user_id, (year(snapshot_date) - year(min(birthdate)))::INT AS age
    FROM past_users WHERE gender IN ('Male', 'Female') GROUP BY snapshot_date, user_id
)
SELECT snapshot_date, trend_id, region_id, count(*) AS request_count,
       min(age) AS min_age, round(avg(age)) AS avg_age, max(age) AS max_age
FROM staged_requested
JOIN ages USING (user_id)
JOIN (SELECT DISTINCT * FROM past_contains WHERE trend_id IS NOT NULL) USING (snapshot_date, text)
JOIN (SELECT DISTINCT * FROM past_lives_in WHERE region_id IS NOT NULL) USING (snapshot_date, user_id)
WHERE request_date < snapshot_date
GROUP BY ALL
