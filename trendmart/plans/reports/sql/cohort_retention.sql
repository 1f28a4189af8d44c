WITH members AS (
    SELECT user_id, min(reg_date) AS registered, date_trunc('month', min(reg_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', min(reg_date))) AS cohort_size
    FROM staged_users WHERE user_id IS NOT NULL AND reg_date IS NOT NULL
    GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, request_date::DATE)::INT AS month_offset, cohort_size,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention
FROM members JOIN staged_requested USING (user_id)
WHERE request_date >= registered
GROUP BY cohort_month, month_offset, cohort_size
