FROM (
-- include load_anchor_model
) WHERE table_name LIKE 'Request%'
