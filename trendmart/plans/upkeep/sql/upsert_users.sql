WITH
-- include user_snapshots
, target AS (FROM kept WHERE snapshot_date = (SELECT max(snapshot_date) FROM past_users)),
source AS (
    FROM staged_users WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY username, birthdate, reg_date, gender) = 1
),
changed AS (FROM source EXCEPT SELECT * EXCLUDE (snapshot_date) FROM target)
SELECT *, if(user_id IN (SELECT user_id FROM target), 'updated', 'inserted') AS action, DATE '2025-01-01' AS changed_on
FROM changed
UNION ALL
SELECT * EXCLUDE (snapshot_date), 'retired', DATE '2025-01-01' FROM target ANTI JOIN source USING (user_id)
UNION ALL
SELECT * EXCLUDE (snapshot_date), 'unchanged', snapshot_date
FROM target SEMI JOIN source USING (user_id) ANTI JOIN changed USING (user_id)
