WITH
-- include file_records screened_records
SELECT bucket_name, object_name, record_no, user_id, request_id, text, request_date, reject_reason
FROM screened WHERE dataset = 'REQUESTED' AND reject_reason IS NULL
UNION ALL BY NAME
SELECT bucket_name, object_name, record_no, reject_reason
FROM screened WHERE dataset = 'REQUESTED' AND reject_reason IS NOT NULL
