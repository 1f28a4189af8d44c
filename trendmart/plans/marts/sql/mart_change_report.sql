-- Step 0 has all old inputs. Steps 1 to 4 switch to the new users, residences, listings and searches.
WITH users AS (
    SELECT 0 AS step, user_id FROM past_users
    WHERE snapshot_date = '2024-12-15' AND gender IN ('Male', 'Female')
    UNION SELECT unnest([1, 2, 3, 4]), user_id FROM staged_users WHERE gender IN ('Male', 'Female')
),
residences AS (
    SELECT unnest([0, 1]) AS step, user_id, region_id FROM past_lives_in WHERE snapshot_date = '2024-12-15'
    UNION SELECT unnest([2, 3, 4]), user_id, region_id FROM staged_lives_in
),
listings AS (
    SELECT unnest([0, 1, 2]) AS step, trend_id, text FROM past_contains WHERE snapshot_date = '2024-12-15'
    UNION SELECT unnest([3, 4]), trend_id, text FROM staged_contains
),
searches AS (
    SELECT unnest([0, 1, 2, 3]) AS step, user_id, text FROM staged_requested WHERE request_date < '2024-12-15'
    UNION ALL SELECT 4, user_id, text FROM staged_requested
),
counts AS (
    SELECT trend_id, region_id,
           count(*) FILTER (step = 0) AS c0, count(*) FILTER (step = 1) AS c1, count(*) FILTER (step = 2) AS c2,
           count(*) FILTER (step = 3) AS c3, count(*) FILTER (step = 4) AS c4
    FROM searches
    JOIN users USING (step, user_id)
    JOIN residences USING (step, user_id)
    JOIN listings USING (step, text)
    WHERE trend_id IS NOT NULL AND region_id IS NOT NULL
    GROUP BY ALL
)
SELECT trend_id, region_id, c0 AS old_count, c4 AS new_count,
       c1 - c0 AS user_effect, c2 - c1 AS residence_effect, c3 - c2 AS listing_effect, c4 - c3 AS search_effect,
       CASE WHEN c0 = 0 THEN 'appeared' WHEN c4 = 0 THEN 'vanished' WHEN c0 = c4 THEN 'unchanged' ELSE 'changed' END
           AS change_type
FROM counts
WHERE c0 > 0 OR c4 > 0
