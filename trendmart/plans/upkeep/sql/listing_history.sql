WITH calendar AS (
    SELECT snapshot_date, row_number() OVER days AS position, lead(snapshot_date) OVER days AS day_after
    FROM (SELECT DISTINCT snapshot_date FROM past_contains)
    WINDOW days AS (ORDER BY snapshot_date)
),
runs AS (
    SELECT *, position - row_number() OVER (PARTITION BY trend_id, text ORDER BY position) AS run
    FROM (SELECT DISTINCT * FROM past_contains WHERE trend_id IS NOT NULL AND text IS NOT NULL)
    JOIN calendar USING (snapshot_date)
)
SELECT trend_id, text, min(snapshot_date) AS valid_from, last(day_after ORDER BY position) AS valid_to,
       count(*)::INT AS snapshot_count
FROM runs
GROUP BY trend_id, text, run
