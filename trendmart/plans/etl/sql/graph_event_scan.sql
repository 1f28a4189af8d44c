WITH
-- include graph_records
SELECT user_id, request_id, text, request_date FROM records WHERE dataset = 'REQUESTED'
