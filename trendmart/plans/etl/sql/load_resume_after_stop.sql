WITH
-- include anchor_tables
SELECT request_id, count(*) AS request_rows, count(*) AS text_rows, count(*) AS date_rows,
       count(*) AS requested_rows,
       (SELECT count(*) FROM Contains c WHERE c.request_id = s.request_id) AS contains_rows
FROM ok_searches s
GROUP BY request_id
