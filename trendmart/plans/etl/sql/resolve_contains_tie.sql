WITH
-- include anchor_tables
SELECT *, TIMESTAMP '2025-01-01' AS load_date FROM Contains
