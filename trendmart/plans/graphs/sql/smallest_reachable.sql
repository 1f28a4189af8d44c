-- For each of `nodes`, the smallest node that a chain of `links` leads to. Needs WITH RECURSIVE.
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached (node, smallest) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT l.b, min(fresh.smallest)
    FROM reached fresh JOIN both_ways l ON l.a = fresh.node JOIN recurring.reached known ON known.node = l.b
    WHERE fresh.smallest < known.smallest
    GROUP BY l.b
)
