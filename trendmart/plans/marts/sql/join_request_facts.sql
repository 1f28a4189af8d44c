WITH
-- include anchor_tables mart_parts
SELECT *, count(*) AS weight FROM request_facts GROUP BY ALL
