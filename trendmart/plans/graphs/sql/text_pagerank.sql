WITH RECURSIVE
-- include search_transitions
, nodes AS (SELECT text, count(*) OVER () AS n FROM (SELECT DISTINCT text FROM path_searches)),
shares AS (
    SELECT text, next_text, count(*) / sum(count(*)) OVER (PARTITION BY text) AS share FROM transitions GROUP BY text, next_text
),
scores (step, text, score) AS (
    SELECT 0, text, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, nodes.text, 0.15 / n + 0.85 * (coalesce(received, 0) + stranded / n)
    FROM nodes
    CROSS JOIN (
        SELECT step, sum(if(text IN (SELECT text FROM shares), 0, score)) AS stranded FROM scores WHERE step < 20 GROUP BY step
    )
    LEFT JOIN (
        SELECT next_text, sum(score * share) AS received FROM scores JOIN shares USING (text) GROUP BY next_text
    ) ON next_text = nodes.text
)
SELECT text, score FROM scores WHERE step = 20
