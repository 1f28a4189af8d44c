WITH
-- include distinct_ties
SELECT trend_id, region_id, count(*) AS request_count,
       count(*) FILTER (request_date IS NULL OR request_date >= DATE '2024-12-01') AS added_count,
       min(age) AS min_age, round(avg(age)) AS avg_age, max(age) AS max_age
FROM trend_searches JOIN qualified_ages USING (user_id) JOIN residences USING (user_id)
GROUP BY ALL
