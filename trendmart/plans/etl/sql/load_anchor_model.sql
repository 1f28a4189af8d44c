WITH
-- include anchor_tables
, stored (table_name, id, other_id, value) AS (
    SELECT 'Region', region_id, NULL, NULL FROM ok_regions
    UNION ALL SELECT 'Region_Name', region_id, NULL, name FROM Region_Name
    UNION ALL SELECT 'Trend', trend_id, NULL, NULL FROM ok_trends
    UNION ALL SELECT 'Trend_Name', trend_id, NULL, name FROM Trend_Name
    UNION ALL SELECT 'Trend_Status', trend_id, NULL, status_id::VARCHAR FROM Trend_Status
    UNION ALL SELECT 'User', user_id, NULL, NULL FROM ok_users
    UNION ALL SELECT 'User_Username', user_id, NULL, username FROM User_Username
    UNION ALL SELECT 'User_Birthdate', user_id, NULL, birthdate::VARCHAR FROM User_Birthdate
    UNION ALL SELECT 'User_Regdate', user_id, NULL, reg_date::VARCHAR FROM User_Regdate
    UNION ALL SELECT 'User_Gender', user_id, NULL, gender_id::VARCHAR FROM User_Gender
    UNION ALL SELECT 'Request', request_id, NULL, NULL FROM ok_searches
    UNION ALL SELECT 'Request_Text', request_id, NULL, text FROM Request_Text
    UNION ALL SELECT 'Request_Date', request_id, NULL, strftime(date, '%Y-%m-%d %H:%M:%S') FROM Request_Date
    UNION ALL SELECT 'Requested', user_id, request_id, NULL FROM Requested
    UNION ALL SELECT 'Lives', user_id, region_id, NULL FROM Lives
    UNION ALL SELECT 'Contains', trend_id, request_id, NULL FROM Contains
)
SELECT *, TIMESTAMP '2025-01-01' AS load_date FROM stored
