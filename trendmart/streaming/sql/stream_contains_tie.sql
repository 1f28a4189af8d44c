SELECT DISTINCT trend_id, request_id, snapshot_date
FROM past_contains JOIN staged_requested USING (text)
WHERE trend_id IS NOT NULL AND request_id IS NOT NULL
  AND request_date >= snapshot_date AND request_date < snapshot_date + 14
