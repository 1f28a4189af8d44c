WITH
-- include anchor_tables mart_parts
SELECT text AS request_text, count(*) AS request_count, gender_id, region_id, trend_id FROM request_facts GROUP BY ALL
