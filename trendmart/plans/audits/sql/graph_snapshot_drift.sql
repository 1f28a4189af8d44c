WITH
-- include graph_records screened_records anchor_tables
, both_sides AS (
    SELECT * EXCLUDE (malformed, dates_given, reject_reason), true AS in_graph
    FROM screened WHERE reject_reason IS NULL
    UNION ALL BY NAME SELECT 'Region' AS dataset, * FROM ok_regions
    UNION ALL BY NAME SELECT 'Trend' AS dataset, * FROM ok_trends
    UNION ALL BY NAME SELECT 'User' AS dataset, * FROM ok_users
    UNION ALL BY NAME SELECT 'LIVES_IN' AS dataset, * FROM Lives
    UNION ALL BY NAME SELECT 'CONTAINS' AS dataset, * FROM ok_listings
    UNION ALL BY NAME SELECT 'REQUESTED' AS dataset, * FROM ok_searches
),
old_rows AS (SELECT * EXCLUDE (in_graph) FROM both_sides WHERE in_graph IS NULL),
new_rows AS (SELECT * EXCLUDE (in_graph) FROM both_sides WHERE in_graph),
placed AS (
    SELECT dataset, 'both' AS side FROM (FROM old_rows INTERSECT ALL FROM new_rows)
    UNION ALL SELECT dataset, 'snapshot' FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION ALL SELECT dataset, 'graph' FROM (FROM new_rows EXCEPT ALL FROM old_rows)
)
SELECT dataset, count(*) FILTER (side = 'both') AS shared_rows,
       count(*) FILTER (side = 'snapshot') AS snapshot_only_rows,
       count(*) FILTER (side = 'graph') AS graph_only_rows
FROM unnest(['Region', 'Trend', 'User', 'LIVES_IN', 'CONTAINS', 'REQUESTED']) AS t(dataset)
LEFT JOIN placed USING (dataset)
GROUP BY dataset
