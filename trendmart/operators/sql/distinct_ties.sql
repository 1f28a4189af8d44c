-- Listings and residences as sets, and searches with each trend that lists them.
listings AS (SELECT DISTINCT trend_id, text FROM staged_contains WHERE trend_id IS NOT NULL AND text IS NOT NULL),
residences AS (SELECT DISTINCT user_id, region_id FROM staged_lives_in WHERE region_id IS NOT NULL),
trend_searches AS (FROM staged_requested JOIN listings USING (text)),
demand AS (SELECT text, count(*) AS search_count FROM staged_requested WHERE text IS NOT NULL GROUP BY text),
unlisted AS (FROM demand ANTI JOIN listings USING (text)),
genders AS (SELECT DISTINCT user_id, lower(gender) AS gender FROM staged_users WHERE gender IN ('Male', 'Female')),
qualified_ages AS (
    SELECT user_id, (2025 - year(min(birthdate)))::INT AS age
    FROM staged_users WHERE gender IN ('Male', 'Female') GROUP BY user_id
)
