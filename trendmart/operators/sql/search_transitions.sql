-- Steps from one search to the same user's next, within half an hour and to another text.
path_searches AS (
    SELECT DISTINCT * FROM staged_requested WHERE user_id IS NOT NULL AND text IS NOT NULL AND request_date IS NOT NULL
),
transitions AS (
    SELECT user_id, text, lead(text) OVER timeline AS next_text
    FROM path_searches
    WINDOW timeline AS (PARTITION BY user_id ORDER BY request_date, request_id, text)
    QUALIFY text <> next_text AND lead(request_date) OVER timeline <= request_date + INTERVAL 30 MINUTE
)
