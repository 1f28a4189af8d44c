WITH
-- include distinct_ties
SELECT trend_id, l.text, count(s.text) AS search_count, max(request_date) AS last_seen
FROM listings l LEFT JOIN staged_requested s ON s.text = l.text
GROUP BY trend_id, l.text
HAVING count(*) FILTER (request_date >= DATE '2025-01-01' - 30) = 0
