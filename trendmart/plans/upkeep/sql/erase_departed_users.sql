SELECT user_id, max(snapshot_date) AS last_seen, count(*) AS user_rows,
       (SELECT count(*) FROM past_lives_in r WHERE r.user_id = u.user_id)
       + (SELECT count(*) FROM staged_lives_in r WHERE r.user_id = u.user_id) AS residence_rows,
       (SELECT count(*) FROM staged_requested r WHERE r.user_id = u.user_id) AS request_rows,
       0::BIGINT AS rows_left
FROM past_users u ANTI JOIN staged_users USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
