WITH
-- include distinct_ties
, user_ages AS (
    SELECT user_id, (2025 - year(min(birthdate)))::INT AS age FROM staged_users WHERE birthdate IS NOT NULL GROUP BY user_id
),
cells AS (
    SELECT trend_id, region_id, count(*) AS n, list(age ORDER BY age) AS ages, stddev_pop(age) AS age_stddev
    FROM trend_searches JOIN residences USING (user_id) JOIN user_ages USING (user_id)
    GROUP BY ALL
)
SELECT trend_id, region_id, n AS search_count, ages[(25 * n + 99) // 100] AS age_p25, ages[(50 * n + 99) // 100] AS age_p50,
       ages[(75 * n + 99) // 100] AS age_p75, ages[(90 * n + 99) // 100] AS age_p90, age_stddev
FROM cells
