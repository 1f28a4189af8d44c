WITH elements AS (
    SELECT *, count(*) OVER (PARTITION BY kind, label) AS element_count
    FROM (
        SELECT 'node' AS kind, unnest(list_distinct(node_labels)) AS label, props FROM graph_nodes
        UNION ALL SELECT 'edge', edge_type, props FROM graph_edges
    )
)
SELECT kind, label, property, element_count,
       count(*) FILTER (value <> '') AS filled_count,
       count(*) FILTER (value SIMILAR TO '[0-9]{1,18}') AS integer_count,
       count(*) FILTER (value[:10] SIMILAR TO '\d{4}-\d\d-\d\d') AS date_count,
       coalesce(max(length(value)), 0)::INT AS max_length
FROM (SELECT *, unnest(map_keys(props)) AS property, unnest(map_values(props)) AS value FROM elements)
GROUP BY kind, label, property, element_count
