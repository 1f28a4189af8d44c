WITH
-- include distinct_ties
, cells AS (
    SELECT trend_id, region_id, count(*) AS search_count FROM trend_searches JOIN residences USING (user_id) GROUP BY ALL
)
SELECT *, search_count / sum(search_count) OVER (PARTITION BY region_id) AS region_share,
       region_share / (sum(search_count) OVER (PARTITION BY trend_id) / sum(search_count) OVER ()) AS affinity,
       row_number() OVER (PARTITION BY region_id ORDER BY search_count DESC, trend_id)::INT AS trend_rank
FROM cells
