WITH
-- include anchor_tables
SELECT 'Request' AS table_name, request_id, NULL::BIGINT AS other_id, NULL::VARCHAR AS text, NULL::TIMESTAMP AS request_date
FROM ok_searches
UNION ALL SELECT 'Request_Text', request_id, NULL, text, NULL FROM Request_Text
UNION ALL SELECT 'Request_Date', request_id, NULL, NULL, date FROM Request_Date
UNION ALL SELECT 'Requested', request_id, user_id, NULL, NULL FROM Requested
UNION ALL SELECT 'Contains', request_id, trend_id, NULL, NULL FROM Contains
