WITH
-- include file_records screened_records
, complete AS (
    SELECT bucket_name FROM split_records WHERE dataset <> '' GROUP BY ALL HAVING count(DISTINCT dataset) = 6
),
good AS (FROM screened WHERE reject_reason IS NULL),
destinations (dataset, table_names) AS (
    VALUES ('Region', ['Region', 'Region_Name']),
           ('User', ['User', 'User_Username', 'User_Birthdate', 'User_Regdate', 'User_Gender']),
           ('Trend', ['Trend', 'Trend_Name', 'Trend_Status']),
           ('REQUESTED', ['Request', 'Request_Text', 'Request_Date', 'Requested']),
           ('LIVES_IN', ['Lives']),
           (NULL, ['Contains', 'Quarantine'])
),
stored AS (
    SELECT bucket_name, unnest(table_names) AS table_name FROM good JOIN destinations USING (dataset)
    UNION ALL
    SELECT bucket_name, 'Contains'
    FROM good a JOIN good b USING (bucket_name, text) WHERE a.dataset = 'CONTAINS' AND b.dataset = 'REQUESTED'
    UNION ALL
    SELECT bucket_name, 'Quarantine' FROM screened WHERE reject_reason IS NOT NULL
)
SELECT bucket_name, table_name, count(stored.table_name) AS row_count
FROM (SELECT bucket_name, unnest(table_names) AS table_name FROM complete, destinations)
LEFT JOIN stored USING (bucket_name, table_name)
GROUP BY ALL
