WITH
-- include graph_records
SELECT dataset, user_id, region_id, trend_id, text FROM records WHERE dataset IN ('LIVES_IN', 'CONTAINS')
