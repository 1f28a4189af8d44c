WITH
-- include graph_records
SELECT dataset, region_id, trend_id, user_id, name, status, username, birthdate, reg_date, gender
FROM records WHERE dataset IN ('Region', 'Trend', 'User')
