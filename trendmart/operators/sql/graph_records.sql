-- The records of the six datasets, as text, from the graph.
linked AS (
    SELECT edge_type, e.props AS e, s.props AS s, d.props AS d, s.node_labels AS from_labels, d.node_labels AS to_labels
    FROM graph_edges e
    JOIN graph_nodes s ON s.node_id = e.src
    JOIN graph_nodes d ON d.node_id = e.dst
),
graph_values AS (
    SELECT 'Region' AS dataset, props['regionId'] AS region_id, props['name'] AS name
    FROM graph_nodes WHERE list_contains(node_labels, 'Region')
    UNION ALL BY NAME
    SELECT 'Trend' AS dataset, props['trendId'] AS trend_id, props['name'] AS name, props['status'] AS status
    FROM graph_nodes WHERE list_contains(node_labels, 'Trend')
    UNION ALL BY NAME
    SELECT 'User' AS dataset, props['userId'] AS user_id, props['username'] AS username,
           props['birthdate'] AS birthdate, props['regDate'] AS reg_date, props['gender'] AS gender
    FROM graph_nodes WHERE list_contains(node_labels, 'User')
    UNION ALL BY NAME
    SELECT edge_type AS dataset, s['userId'] AS user_id, d['regionId'] AS region_id
    FROM linked WHERE edge_type = 'LIVES_IN' AND list_contains(from_labels, 'User') AND list_contains(to_labels, 'Region')
    UNION ALL BY NAME
    SELECT edge_type AS dataset, s['trendId'] AS trend_id, d['text'] AS text
    FROM linked WHERE edge_type = 'CONTAINS' AND list_contains(from_labels, 'Trend') AND list_contains(to_labels, 'Request')
    UNION ALL BY NAME
    SELECT edge_type AS dataset, s['userId'] AS user_id, e['requestId'] AS request_id, d['text'] AS text,
           e['requestDate'] AS request_date
    FROM linked WHERE edge_type = 'REQUESTED' AND list_contains(from_labels, 'User') AND list_contains(to_labels, 'Request')
),
records AS (SELECT nullif(COLUMNS(*), ''), false AS malformed FROM graph_values)
