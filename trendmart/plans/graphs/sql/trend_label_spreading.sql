WITH RECURSIVE
-- include search_transitions
, steps AS (SELECT text, next_text FROM transitions UNION ALL SELECT next_text, text FROM transitions),
labelled (text, trend_id, round_no, weight) USING KEY (text) AS (
    SELECT text, min(trend_id), 0, 0::BIGINT FROM staged_contains WHERE trend_id IS NOT NULL AND text IS NOT NULL GROUP BY text
    UNION ALL
    SELECT next_text, trend_id, (SELECT max(round_no) + 1 FROM labelled), count(*)
    FROM recurring.labelled JOIN steps USING (text)
    WHERE next_text NOT IN (SELECT text FROM recurring.labelled)
    GROUP BY next_text, trend_id
    QUALIFY row_number() OVER (PARTITION BY next_text ORDER BY count(*) DESC, trend_id) = 1
)
FROM (SELECT DISTINCT text FROM path_searches) LEFT JOIN labelled USING (text)
WHERE round_no IS DISTINCT FROM 0
