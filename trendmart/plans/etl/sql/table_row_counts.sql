SELECT 'staged_regions' AS table_name, count(*) AS row_count FROM staged_regions
UNION ALL SELECT 'staged_trends', count(*) FROM staged_trends
UNION ALL SELECT 'staged_users', count(*) FROM staged_users
UNION ALL SELECT 'staged_lives_in', count(*) FROM staged_lives_in
UNION ALL SELECT 'staged_contains', count(*) FROM staged_contains
UNION ALL SELECT 'staged_requested', count(*) FROM staged_requested
UNION ALL SELECT 'graph_nodes', count(*) FROM graph_nodes
UNION ALL SELECT 'graph_edges', count(*) FROM graph_edges
