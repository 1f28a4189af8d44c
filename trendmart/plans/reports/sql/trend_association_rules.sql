WITH
-- include distinct_ties
, baskets AS (SELECT DISTINCT user_id, trend_id FROM trend_searches WHERE user_id IS NOT NULL),
premises AS (
    SELECT *, count(*) OVER (PARTITION BY trends) AS holders
    FROM (
        SELECT user_id, [trend_id] AS trends FROM baskets
        UNION ALL
        SELECT user_id, [a.trend_id, b.trend_id] FROM baskets a JOIN baskets b USING (user_id) WHERE a.trend_id < b.trend_id
    )
),
rules AS (
    SELECT trends, holders, trend_id AS consequent, count(*) AS user_count
    FROM premises JOIN baskets USING (user_id) WHERE NOT list_contains(trends, trend_id)
    GROUP BY ALL
)
SELECT array_to_string(trends, ',') AS antecedent, consequent, user_count, user_count / holders AS confidence,
       user_count / holders / ((SELECT count(*) FROM baskets WHERE trend_id = consequent) / everybody) AS lift
FROM rules, (SELECT count(DISTINCT user_id) AS everybody FROM baskets)
WHERE user_count >= 5 AND 100 * user_count >= everybody AND 2 * user_count >= holders
