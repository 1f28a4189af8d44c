WITH RECURSIVE spelled AS (SELECT text, count(*) AS search_count FROM staged_requested GROUP BY text),
-- include one_edit_texts
, nodes AS (SELECT DISTINCT a AS node FROM one_edit),
links AS (FROM one_edit),
-- include smallest_reachable
SELECT text, search_count, first(text) OVER (cluster ORDER BY search_count DESC, text) AS canonical_text,
       count(*) OVER cluster AS cluster_size, sum(search_count) OVER cluster::BIGINT AS cluster_searches
FROM reached JOIN spelled ON text = node
WINDOW cluster AS (PARTITION BY smallest)
