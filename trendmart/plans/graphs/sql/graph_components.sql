WITH RECURSIVE nodes AS (SELECT node_id AS node FROM graph_nodes),
links AS (
    SELECT src AS a, dst AS b FROM graph_edges
    WHERE edge_type IN ('LIVES_IN', 'CONTAINS', 'REQUESTED') AND src IN (FROM nodes) AND dst IN (FROM nodes)
),
-- include smallest_reachable
SELECT node AS node_id, smallest AS component_id, count(*) OVER (PARTITION BY smallest) AS component_size FROM reached
