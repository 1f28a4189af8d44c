WITH
-- include distinct_ties
, weeks AS (
    SELECT region_id, date_trunc('week', request_date)::DATE AS week_start, text, count(*) AS search_count
    FROM staged_requested JOIN residences USING (user_id)
    WHERE text IS NOT NULL AND request_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT w.*, coalesce(p.search_count, 0) AS previous_count, (w.search_count + 5) / (previous_count + 5) AS growth
    FROM weeks w LEFT JOIN weeks p ON p.region_id = w.region_id AND p.text = w.text AND p.week_start = w.week_start - 7
)
SELECT region_id, week_start,
       row_number() OVER (PARTITION BY region_id, week_start ORDER BY growth DESC, text)::INT AS text_rank,
       text, search_count, previous_count, growth
FROM compared WHERE search_count > previous_count
QUALIFY text_rank <= 5
