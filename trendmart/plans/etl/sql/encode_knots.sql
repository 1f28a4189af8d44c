SELECT 'gender' AS knot, gender AS label, CASE gender WHEN 'Male' THEN 1 WHEN 'Female' THEN 2 END AS code,
       count(*) AS row_count
FROM staged_users GROUP BY gender
UNION ALL
SELECT 'status', status, CASE status WHEN 'active' THEN 1 WHEN 'inactive' THEN 2 END, count(*)
FROM staged_trends GROUP BY status
