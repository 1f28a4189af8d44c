-- Every string of 400 bytes is counted, and the stretches between the repeated ones are kept.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, encode(coalesce(text, '')) AS bytes,
           octet_length(bytes) AS n_bytes
    FROM documents
),
repeated AS (
    SELECT place, start, start + 400 AS stop
    FROM (SELECT place, start, md5_number(bytes[start + 1 : start + 400]) AS content
          FROM (SELECT place, bytes, unnest(range(n_bytes - 399)) AS start FROM texts))
    QUALIFY count(*) OVER (PARTITION BY content) > 1
),
-- An empty cut at each text's end closes its last stretch.
cuts AS (
    SELECT place, start, stop, lag(stop) OVER (PARTITION BY place ORDER BY start) AS reached
    FROM (SELECT * FROM repeated UNION ALL SELECT place, n_bytes, n_bytes FROM texts)
    QUALIFY reached IS NULL OR reached < start
)
SELECT doc_id, n_bytes,
       CAST(n_bytes - sum(start - coalesce(reached, 0)) AS BIGINT) AS n_removed,
       count(*) FILTER (WHERE stop > start) AS n_spans,
       sha256(unhex(string_agg(hex(bytes[coalesce(reached, 0) + 1 : start]), '' ORDER BY start)))
           AS kept_sha256
FROM texts
JOIN cuts USING (place)
GROUP BY place, doc_id, n_bytes
