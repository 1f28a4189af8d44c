WITH
-- include distinct_ties
SELECT text, count(*) AS search_count, count(DISTINCT user_id) AS user_count,
       min(request_date) AS first_seen, max(request_date) AS last_seen
FROM staged_requested SEMI JOIN unlisted USING (text)
GROUP BY text
