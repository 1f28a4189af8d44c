WITH old_tie AS (
    SELECT trend_id, request_id FROM past_contains JOIN staged_requested USING (text)
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM past_contains)
),
new_tie AS (SELECT trend_id, request_id FROM staged_contains JOIN staged_requested USING (text))
FROM (
    SELECT *, 'insert' AS action FROM (FROM new_tie EXCEPT FROM old_tie)
    UNION ALL SELECT *, 'delete' FROM (FROM old_tie EXCEPT FROM new_tie)
)
WHERE trend_id IS NOT NULL AND request_id IS NOT NULL
