WITH
-- include user_snapshots
, earlier AS (
    SELECT kept.* REPLACE (day_after AS snapshot_date)
    FROM kept JOIN calendar ON kept.snapshot_date = calendar.snapshot_date WHERE day_after IS NOT NULL
),
compared AS (
    SELECT snapshot_date, user_id,
           CASE WHEN o.user_id IS NULL THEN 'insert' WHEN n.user_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
           if(change_type = 'update', concat_ws(',',
               if(n.username IS DISTINCT FROM o.username, 'username', NULL),
               if(n.birthdate IS DISTINCT FROM o.birthdate, 'birthdate', NULL),
               if(n.reg_date IS DISTINCT FROM o.reg_date, 'reg_date', NULL),
               if(n.gender IS DISTINCT FROM o.gender, 'gender', NULL)), NULL) AS changed_columns,
           n.username, n.birthdate, n.reg_date, n.gender
    FROM kept n FULL JOIN earlier o USING (snapshot_date, user_id)
)
FROM compared WHERE changed_columns IS DISTINCT FROM ''
