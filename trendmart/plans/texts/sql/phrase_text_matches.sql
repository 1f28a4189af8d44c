WITH
-- include distinct_ties
, spaced AS (
    SELECT text, regexp_replace(' ' || text || ' ', ' +', ' ', 'g') AS padded, len(string_split(padded, ' ')) - 2 AS words
    FROM (SELECT text FROM unlisted UNION SELECT text FROM listings)
)
SELECT u.text, trend_id, first(l.text ORDER BY l.words DESC, l.text) AS listed_text, search_count
FROM (FROM unlisted JOIN spaced USING (text)) u
JOIN (FROM listings JOIN spaced USING (text) WHERE words > 0) l ON contains(u.padded, l.padded)
GROUP BY u.text, trend_id, search_count
