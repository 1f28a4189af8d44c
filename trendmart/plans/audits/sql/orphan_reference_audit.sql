SELECT relation, missing_id, count(*) AS row_count
FROM (
    SELECT 'requested_user' AS relation, user_id AS missing_id FROM staged_requested ANTI JOIN staged_users USING (user_id)
    UNION ALL SELECT 'lives_user', user_id FROM staged_lives_in ANTI JOIN staged_users USING (user_id)
    UNION ALL SELECT 'lives_region', region_id FROM staged_lives_in ANTI JOIN staged_regions USING (region_id)
    UNION ALL SELECT 'contains_trend', trend_id FROM staged_contains ANTI JOIN staged_trends USING (trend_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
