SELECT *, min(snapshot_date) OVER (PARTITION BY user_id) AS first_seen
FROM past_users WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC, username, birthdate, reg_date, gender) = 1
