WITH
-- include distinct_ties
, counts AS (
    SELECT trend_id, region_id, gender, text, count(DISTINCT request_id) AS request_count
    FROM trend_searches JOIN residences USING (user_id) JOIN genders USING (user_id)
    WHERE request_id IS NOT NULL
    GROUP BY ALL
)
SELECT trend_id, region_id, gender, row_number() OVER (audience ORDER BY request_count DESC, text)::INT AS text_rank,
       text, request_count, sum(request_count) OVER audience::BIGINT AS gender_total
FROM counts
WINDOW audience AS (PARTITION BY trend_id, region_id, gender)
QUALIFY text_rank <= 5
