SELECT DISTINCT * FROM staged_requested WHERE request_id IS NOT NULL
