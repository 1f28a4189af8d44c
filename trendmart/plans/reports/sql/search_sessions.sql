WITH ordered AS (
    SELECT *, row_number() OVER timeline AS place,
           coalesce(request_date > lag(request_date) OVER timeline + INTERVAL 30 MINUTE, true) AS opens,
           count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(request_date)
                          RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS rate
    FROM (SELECT DISTINCT * FROM staged_requested WHERE user_id IS NOT NULL AND request_date IS NOT NULL)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY request_date, request_id, text)
)
SELECT user_id, session_no, min(request_date) AS started_at, max(request_date) AS ended_at, count(*) AS search_count,
       count(DISTINCT text) AS text_count, first(text ORDER BY place) AS first_text,
       last(text ORDER BY place) AS last_text, max(rate) AS peak_per_minute
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY place)::INT AS session_no FROM ordered)
GROUP BY user_id, session_no
