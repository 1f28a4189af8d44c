-- The snapshot days with their neighbours, and one row per user and snapshot.
calendar AS (
    SELECT snapshot_date, row_number() OVER days AS position,
           lag(snapshot_date) OVER days AS day_before, lead(snapshot_date) OVER days AS day_after
    FROM (SELECT DISTINCT snapshot_date FROM past_users)
    WINDOW days AS (ORDER BY snapshot_date)
),
kept AS (
    FROM past_users WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, snapshot_date ORDER BY username, birthdate, reg_date, gender) = 1
)
