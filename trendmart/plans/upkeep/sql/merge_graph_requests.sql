WITH
-- include graph_records screened_records
, target AS (
    SELECT request_id, user_id, text, request_date
    FROM staged_requested WHERE user_id IS NOT NULL AND request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_date, user_id, text) = 1
),
source AS (
    SELECT request_id, user_id, text, request_date
    FROM screened WHERE dataset = 'REQUESTED' AND reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_date, user_id, text) = 1
)
SELECT *, if(request_id IN (SELECT request_id FROM target), 'updated', 'inserted') AS action
FROM (FROM source EXCEPT FROM target)
UNION ALL SELECT *, 'unchanged' FROM (FROM source INTERSECT FROM target)
UNION ALL SELECT *, 'kept' FROM target ANTI JOIN source USING (request_id)
