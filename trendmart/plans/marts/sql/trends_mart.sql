WITH
-- include anchor_tables mart_parts
SELECT * EXCLUDE (trend_id, region_id) FROM mart
