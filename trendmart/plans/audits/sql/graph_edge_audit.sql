WITH patterns (edge_type, source, target) AS (
    VALUES ('LIVES_IN', 'User', 'Region'), ('CONTAINS', 'Trend', 'Request'), ('REQUESTED', 'User', 'Request')
)
SELECT edge_id, edge_type, CASE
    WHEN source IS NULL THEN 'unknown_type'
    WHEN s.node_id IS NULL THEN 'missing_src'
    WHEN d.node_id IS NULL THEN 'missing_dst'
    WHEN list_contains(s.node_labels, source) AND list_contains(d.node_labels, target) THEN NULL
    WHEN list_contains(d.node_labels, source) AND list_contains(s.node_labels, target) THEN 'reversed'
    ELSE 'wrong_label'
END AS reason
FROM graph_edges
LEFT JOIN patterns USING (edge_type)
LEFT JOIN graph_nodes s ON s.node_id = src
LEFT JOIN graph_nodes d ON d.node_id = dst
WHERE reason IS NOT NULL
