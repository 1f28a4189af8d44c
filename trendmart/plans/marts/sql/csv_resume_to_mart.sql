-- Every id and text is paired with its bucket, so that rows of different buckets never meet.
WITH
-- include file_records screened_records
, complete AS (
    SELECT bucket_name FROM split_records WHERE dataset <> '' GROUP BY ALL HAVING count(DISTINCT dataset) = 6
),
good AS (
    SELECT * REPLACE (
        {bucket_name: bucket_name, id: trend_id} AS trend_id,
        {bucket_name: bucket_name, id: region_id} AS region_id,
        {bucket_name: bucket_name, id: user_id} AS user_id,
        {bucket_name: bucket_name, id: request_id} AS request_id
    )
    FROM screened SEMI JOIN complete USING (bucket_name)
    WHERE reject_reason IS NULL
),
Region_Name AS (SELECT region_id, name FROM good WHERE dataset = 'Region'),
Trend_Name AS (SELECT trend_id, name FROM good WHERE dataset = 'Trend'),
User_Birthdate AS (SELECT user_id, birthdate FROM good WHERE dataset = 'User'),
User_Gender AS (SELECT user_id, if(gender = 'Male', 1, 2) AS gender_id FROM good WHERE dataset = 'User'),
Request_Text AS (SELECT request_id, text FROM good WHERE dataset = 'REQUESTED'),
Requested AS (SELECT user_id, request_id FROM good WHERE dataset = 'REQUESTED'),
Lives AS (SELECT user_id, region_id FROM good WHERE dataset = 'LIVES_IN'),
Contains AS (
    SELECT a.trend_id, b.request_id
    FROM good a JOIN good b USING (bucket_name, text) WHERE a.dataset = 'CONTAINS' AND b.dataset = 'REQUESTED'
),
-- include mart_parts
SELECT trend_id.bucket_name, * EXCLUDE (trend_id, region_id) FROM mart
