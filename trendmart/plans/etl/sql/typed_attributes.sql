WITH
-- include graph_records screened_records
SELECT user_id, username, birthdate, reg_date, gender, reject_reason FROM screened WHERE dataset = 'User'
