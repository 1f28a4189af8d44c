WITH
-- include anchor_tables mart_parts
SELECT trend_id, region_id, count(*) AS fact_count, count(DISTINCT request_id) AS request_count,
       count(*) / count(DISTINCT request_id) AS inflation
FROM trend_facts
GROUP BY trend_id, region_id
