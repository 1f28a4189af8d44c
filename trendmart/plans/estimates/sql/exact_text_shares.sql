WITH
-- include distinct_ties
SELECT trend_id, text, count(*) AS search_count, sum(count(*)) OVER (PARTITION BY trend_id)::BIGINT AS trend_total
FROM trend_searches
GROUP BY trend_id, text
