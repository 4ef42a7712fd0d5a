-- Distinct registry screens, NULL counted as a value.
SELECT DISTINCT chain_id, app_id, page_name, page_type FROM screens
