WITH
-- include distinct_ties
, counts AS (
    SELECT trend_id, word, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS trend_count
    FROM (SELECT trend_id, unnest(string_split(lower(text), ' ')) AS word FROM trend_searches)
    WHERE word <> ''
    GROUP BY trend_id, word
),
scored AS (SELECT *, occurrences * ln((SELECT count(DISTINCT trend_id) FROM counts) / trend_count) AS score FROM counts)
SELECT trend_id, row_number() OVER (PARTITION BY trend_id ORDER BY round(score, 6) DESC, word)::INT AS word_rank,
       word, occurrences, trend_count, score
FROM scored
QUALIFY word_rank <= 10
