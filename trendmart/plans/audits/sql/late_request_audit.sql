WITH timed AS (
    SELECT request_id, date_trunc('second', request_date) AS time
    FROM staged_requested WHERE request_id IS NOT NULL AND request_date IS NOT NULL
),
arrivals AS (
    SELECT request_id, max(max(time)) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM timed GROUP BY request_id
)
SELECT time::DATE AS request_day, count(*) AS search_count, count(*) FILTER (late > 3600) AS late_hour_count,
       count(*) FILTER (late > 86400) AS late_day_count, max(late) AS max_late_seconds
FROM (SELECT time, greatest(date_diff('second', time, newest), 0) AS late FROM timed JOIN arrivals USING (request_id))
GROUP BY ALL
