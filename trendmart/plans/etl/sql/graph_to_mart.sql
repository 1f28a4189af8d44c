WITH
-- include graph_records screened_records
, good AS (FROM screened WHERE reject_reason IS NULL),
staged_regions AS (SELECT region_id, name FROM good WHERE dataset = 'Region'),
staged_trends AS (SELECT trend_id, name, status FROM good WHERE dataset = 'Trend'),
staged_users AS (SELECT user_id, username, birthdate, reg_date, gender FROM good WHERE dataset = 'User'),
staged_lives_in AS (SELECT user_id, region_id FROM good WHERE dataset = 'LIVES_IN'),
staged_contains AS (SELECT trend_id, text FROM good WHERE dataset = 'CONTAINS'),
staged_requested AS (SELECT user_id, request_id, text, request_date FROM good WHERE dataset = 'REQUESTED'),
-- include anchor_tables mart_parts
SELECT * EXCLUDE (trend_id, region_id) FROM mart
