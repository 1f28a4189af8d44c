WITH counts AS (
    SELECT 'Region' AS dataset, count(*) AS record_count, count(*) FILTER (region_id >= 0) AS loadable_count
    FROM staged_regions
    UNION ALL
    SELECT 'Trend', count(*), count(*) FILTER (trend_id >= 0 AND status IN ('active', 'inactive')) FROM staged_trends
    UNION ALL
    SELECT 'User', count(*), count(*) FILTER (user_id >= 0 AND gender IN ('Male', 'Female')) FROM staged_users
    UNION ALL
    SELECT 'LIVES_IN', count(*), count(*) FILTER (user_id >= 0 AND region_id >= 0) FROM staged_lives_in
    UNION ALL
    SELECT 'CONTAINS', count(*), count(*) FILTER (trend_id >= 0) FROM staged_contains
    UNION ALL
    SELECT 'REQUESTED', count(*), count(*) FILTER (user_id >= 0 AND request_id >= 0) FROM staged_requested
)
FROM counts
