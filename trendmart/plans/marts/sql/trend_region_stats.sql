WITH
-- include anchor_tables mart_parts
FROM age_statistics
