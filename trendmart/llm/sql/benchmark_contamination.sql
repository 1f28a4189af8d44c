-- Every window of the benchmark is tried at every word of every document.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME
          SELECT true AS is_item, CAST(item_id AS VARCHAR) AS item_id, text FROM benchmark)
),
runs AS MATERIALIZED (
    SELECT place, is_item, item_id, start,
           list(word) OVER (PARTITION BY place ORDER BY start
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT place, is_item, item_id, unnest(words) AS word, unnest(range(len(words))) AS start
          FROM texts)
),
windows AS (
    SELECT item_id, len(run) AS width, run AS passage
    FROM runs
    WHERE is_item AND (len(run) = 10 OR start = 0)
),
passages AS (
    SELECT place, start, run[1 : width] AS passage
    FROM (SELECT place, start, run, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
          FROM runs
          WHERE NOT is_item)
),
hits AS (
    SELECT place, item_id, unnest(range(start, start + width)) AS word
    FROM passages
    JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT place, doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (place)
GROUP BY place, doc_id, n_words
