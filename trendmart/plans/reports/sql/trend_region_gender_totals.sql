WITH
-- include distinct_ties
SELECT trend_id, region_id, gender, count(DISTINCT request_id) AS request_count, count(DISTINCT user_id) AS user_count
FROM trend_searches JOIN residences USING (user_id) JOIN genders USING (user_id)
WHERE request_id IS NOT NULL
GROUP BY CUBE (trend_id, region_id, gender)
HAVING count(*) > 0
