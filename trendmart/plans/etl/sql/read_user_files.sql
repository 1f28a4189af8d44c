WITH
-- include file_records screened_records
SELECT bucket_name, object_name, record_no, user_id, username, birthdate, reg_date,
       if(gender = 'Male', 1, 2) AS gender_id, reject_reason
FROM screened WHERE dataset = 'User' AND reject_reason IS NULL
UNION ALL BY NAME
SELECT bucket_name, object_name, record_no, reject_reason
FROM screened WHERE dataset = 'User' AND reject_reason IS NOT NULL
