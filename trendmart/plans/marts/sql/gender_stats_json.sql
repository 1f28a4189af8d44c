WITH
-- include anchor_tables mart_parts
FROM gender_documents
