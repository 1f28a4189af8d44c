WITH anchors (anchor, declared) AS (
    VALUES ('Region', ['regionId', 'name']),
           ('Trend', ['trendId', 'name', 'status']),
           ('User', ['userId', 'username', 'birthdate', 'regDate', 'gender'])
),
properties AS (
    SELECT anchor, declared, props[declared[1]] AS id,
           unnest(map_keys(props)) AS property, unnest(map_values(props)) AS value
    FROM graph_nodes JOIN anchors ON list_contains(node_labels, anchor)
)
SELECT anchor, property, try_cast(id AS BIGINT) AS id, value, TIMESTAMP '2025-01-08' AS load_date
FROM properties
WHERE properties.id SIMILAR TO '[0-9]+' AND try_cast(properties.id AS BIGINT) IS NOT NULL
  AND NOT list_contains(declared, property) AND value <> ''
