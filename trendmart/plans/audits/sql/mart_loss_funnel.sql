WITH
-- include distinct_ties
, judged AS (
    SELECT CASE
        WHEN user_id IS NULL OR request_id IS NULL THEN 'null_id'
        WHEN text IS NULL THEN 'null_text'
        WHEN NOT EXISTS (FROM listings l WHERE l.text = s.text) THEN 'unlisted_text'
        WHEN NOT EXISTS (FROM listings l JOIN staged_trends USING (trend_id)
                         WHERE l.text = s.text AND status IN ('active', 'inactive')) THEN 'no_valid_trend'
        WHEN NOT EXISTS (FROM staged_users u WHERE u.user_id = s.user_id) THEN 'unknown_user'
        WHEN NOT EXISTS (FROM genders u WHERE u.user_id = s.user_id) THEN 'invalid_gender'
        WHEN NOT EXISTS (FROM residences r WHERE r.user_id = s.user_id) THEN 'no_residence'
        WHEN NOT EXISTS (FROM residences r JOIN staged_regions USING (region_id) WHERE r.user_id = s.user_id)
            THEN 'unknown_region'
        ELSE 'counted'
    END AS verdict
    FROM staged_requested s
)
SELECT outcome, count(verdict) AS search_count, count(verdict) / greatest((SELECT count(*) FROM judged), 1) AS share
FROM unnest(['null_id', 'null_text', 'unlisted_text', 'no_valid_trend', 'unknown_user', 'invalid_gender',
             'no_residence', 'unknown_region', 'counted']) AS t(outcome)
LEFT JOIN judged ON verdict = outcome
GROUP BY outcome
