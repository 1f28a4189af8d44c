WITH
-- include anchor_tables mart_parts
SELECT *, count(*) AS weight FROM trend_facts GROUP BY ALL
