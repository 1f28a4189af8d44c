WITH
-- include anchor_tables mart_parts
FROM mart
