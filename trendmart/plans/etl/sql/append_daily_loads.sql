SELECT user_id, region_id, count(*) AS row_count, count(DISTINCT snapshot_date) AS load_count,
       min(snapshot_date)::TIMESTAMP AS first_load, max(snapshot_date)::TIMESTAMP AS last_load
FROM (FROM past_lives_in UNION ALL SELECT *, DATE '2025-01-01' FROM staged_lives_in)
WHERE user_id IS NOT NULL AND region_id IS NOT NULL
GROUP BY user_id, region_id
