WITH
-- include distinct_ties
SELECT trend_id, region_id, count(*) AS request_count, min(age) AS min_age, round(avg(age)) AS avg_age,
       max(age) AS max_age, max(request_date) AS last_request
FROM trend_searches JOIN qualified_ages USING (user_id) JOIN residences USING (user_id)
GROUP BY ALL
