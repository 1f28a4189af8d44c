SELECT user_id,
       first(username ORDER BY snapshot_date DESC, username) FILTER (username IS NOT NULL) AS username,
       first(birthdate ORDER BY snapshot_date DESC, birthdate) FILTER (birthdate IS NOT NULL) AS birthdate,
       first(reg_date ORDER BY snapshot_date DESC, reg_date) FILTER (reg_date IS NOT NULL) AS reg_date,
       first(code ORDER BY snapshot_date DESC, code) FILTER (code IS NOT NULL) AS gender_id,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM (SELECT *, CASE gender WHEN 'Male' THEN 1 WHEN 'Female' THEN 2 END AS code FROM past_users)
WHERE user_id IS NOT NULL AND snapshot_date <= DATE '2024-11-20'
GROUP BY user_id
