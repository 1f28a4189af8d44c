WITH nodes AS (
    SELECT DISTINCT label || ':' || key AS node_id, label
    FROM (
        SELECT 'Region' AS label, region_id::VARCHAR AS key FROM staged_regions
        UNION ALL SELECT 'Trend', trend_id::VARCHAR FROM staged_trends
        UNION ALL SELECT 'User', user_id::VARCHAR FROM staged_users
        UNION ALL SELECT 'Request', text FROM staged_contains
        UNION ALL SELECT 'Request', text FROM staged_requested
    )
    WHERE key IS NOT NULL
),
edges AS (
    FROM (
        SELECT 'User:' || user_id AS src, 'Region:' || region_id AS dst FROM staged_lives_in
        UNION ALL SELECT 'Trend:' || trend_id, 'Request:' || text FROM staged_contains
        UNION ALL SELECT 'User:' || user_id, 'Request:' || text FROM staged_requested
    )
    WHERE src IN (SELECT node_id FROM nodes) AND dst IN (SELECT node_id FROM nodes)
)
SELECT node_id, label,
       (SELECT count(*) FROM edges WHERE src = node_id) AS out_degree,
       (SELECT count(*) FROM edges WHERE dst = node_id) AS in_degree
FROM nodes
