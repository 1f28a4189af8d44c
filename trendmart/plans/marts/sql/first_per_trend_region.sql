WITH
-- include anchor_tables mart_parts
FROM first_names
