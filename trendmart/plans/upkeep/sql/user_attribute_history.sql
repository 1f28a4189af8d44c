WITH
-- include user_snapshots
, cells AS (
    SELECT user_id, snapshot_date, position, day_after,
           unnest(['username', 'birthdate', 'reg_date', 'gender']) AS attribute,
           unnest([username, birthdate::VARCHAR, reg_date::VARCHAR, gender]) AS value
    FROM kept JOIN calendar USING (snapshot_date)
),
runs AS (
    SELECT *, position - row_number() OVER (PARTITION BY user_id, attribute, value ORDER BY position) AS run FROM cells
)
SELECT user_id, attribute, value, min(snapshot_date) AS valid_from, last(day_after ORDER BY position) AS valid_to
FROM runs
GROUP BY user_id, attribute, value, run
