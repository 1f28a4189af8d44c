-- The 16 anchor tables, from the six staged tables.
ok_regions AS (FROM staged_regions WHERE region_id IS NOT NULL),
ok_trends AS (FROM staged_trends WHERE trend_id IS NOT NULL AND status IN ('active', 'inactive')),
ok_users AS (FROM staged_users WHERE user_id IS NOT NULL AND gender IN ('Male', 'Female')),
ok_listings AS (FROM staged_contains WHERE trend_id IS NOT NULL),
ok_searches AS (FROM staged_requested WHERE user_id IS NOT NULL AND request_id IS NOT NULL),
Region_Name AS (SELECT region_id, name FROM ok_regions),
Trend_Name AS (SELECT trend_id, name FROM ok_trends),
Trend_Status AS (SELECT trend_id, if(status = 'active', 1, 2) AS status_id FROM ok_trends),
User_Username AS (SELECT user_id, username FROM ok_users),
User_Birthdate AS (SELECT user_id, birthdate FROM ok_users),
User_Regdate AS (SELECT user_id, reg_date FROM ok_users),
User_Gender AS (SELECT user_id, if(gender = 'Male', 1, 2) AS gender_id FROM ok_users),
Request_Text AS (SELECT request_id, text FROM ok_searches),
Request_Date AS (SELECT request_id, request_date AS date FROM ok_searches),
Requested AS (SELECT user_id, request_id FROM ok_searches),
Lives AS (FROM staged_lives_in WHERE user_id IS NOT NULL AND region_id IS NOT NULL),
Contains AS (SELECT trend_id, request_id FROM ok_listings JOIN Request_Text USING (text))
