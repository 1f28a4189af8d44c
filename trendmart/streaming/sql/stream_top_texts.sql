WITH
-- include distinct_ties
, counts AS (
    SELECT region_id, request_date::DATE AS request_day, text, count(*) AS search_count
    FROM staged_requested JOIN residences USING (user_id)
    WHERE text IS NOT NULL AND request_date IS NOT NULL
    GROUP BY ALL
)
SELECT region_id, request_day,
       row_number() OVER (PARTITION BY region_id, request_day ORDER BY search_count DESC, text)::INT AS text_rank,
       text, search_count
FROM counts
QUALIFY text_rank <= 5
