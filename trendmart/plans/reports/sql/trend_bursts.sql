WITH
-- include distinct_ties
, days AS (
    SELECT trend_id, request_date::DATE AS day, count(*) AS n FROM trend_searches WHERE request_date IS NOT NULL GROUP BY ALL
),
hot AS (
    SELECT *, day - row_number() OVER (PARTITION BY trend_id ORDER BY day)::INT AS run
    FROM days d
    WHERE n >= 10
      AND day >= (SELECT min(day) + 14 FROM days e WHERE e.trend_id = d.trend_id)
      AND 14 * n > (SELECT 3 * coalesce(sum(n), 0) FROM days e
                    WHERE e.trend_id = d.trend_id AND e.day BETWEEN d.day - 14 AND d.day - 1)
)
SELECT trend_id, min(day) AS start_day, max(day) AS end_day, sum(n)::BIGINT AS search_count,
       first(day ORDER BY n DESC, day) AS peak_day, max(n) AS peak_count
FROM hot
GROUP BY trend_id, run
