WITH
-- include anchor_tables mart_parts
SELECT trend_id, region_id, gender, sum(request_count)::BIGINT AS gender_total FROM gender_texts GROUP BY ALL
