WITH searches AS (SELECT DISTINCT * FROM main.staged_requested),
robots AS (
    SELECT user_id
    FROM (SELECT DISTINCT user_id, request_date AS span_start FROM searches)
    JOIN searches USING (user_id)
    WHERE request_date >= span_start AND request_date < span_start + INTERVAL 60 SECOND
    GROUP BY user_id, span_start
    HAVING count(*) >= 20
),
staged_requested AS (FROM main.staged_requested ANTI JOIN robots USING (user_id)),
-- include anchor_tables mart_parts
SELECT * EXCLUDE (trend_id, region_id) FROM mart
