SELECT request_id, request_date AS date FROM staged_requested WHERE user_id IS NOT NULL AND request_id IS NOT NULL
